"""Preparing text corpora for training language models.

Each module holds one operator as plain functions over DataFrames:
``exact_dedup``, ``near_dedup``, ``line_dedup``, ``decontaminate``,
``html_text``, ``licences``, ``mixing``, ``personal_data``, ``language`` and
``url_rules``. ``queries`` applies each of them to a folder of tables.
"""
