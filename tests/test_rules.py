"""Classification rules on hand-built rows, including the odd cases of the raw feeds.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ridgeline.plans import leads, places, web

HIT_COLUMNS = [
    "etl_ztg_id", "post_page_event", "post_event_list", "post_evar87", "post_evar88", "post_evar81", "post_channel",
    "post_evar117", "post_evar118", "post_prop31", "post_prop32", "va_closer_id", "va_finder_id", "post_prop40",
]


def hits(spark, rows):
    full = [tuple(r.get(c) for c in HIT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in HIT_COLUMNS))


def by_id(df):
    return {r["etl_ztg_id"]: r for r in df.collect()}


def test_event_codes_are_exact_members(spark):
    df = hits(spark, [
        {"etl_ztg_id": "h1", "post_page_event": " 0 ", "post_event_list": "253"},
        {"etl_ztg_id": "h2", "post_page_event": "0", "post_event_list": "2530,1"},
        {"etl_ztg_id": "h3", "post_page_event": "100", "post_event_list": "1, 253 ,240"},
        {"etl_ztg_id": "h4", "post_page_event": "5", "post_event_list": "253"},
        {"etl_ztg_id": "h5", "post_page_event": "0", "post_event_list": None},
        {"etl_ztg_id": "h6", "post_page_event": "0", "post_event_list": "186,187", "post_evar87": " 123456789 ", "post_evar88": "X"},
    ])
    got = by_id(web.with_event_flags(df))
    assert got["h1"]["social_share"] == "y"
    assert got["h2"]["social_share"] == "n"
    assert got["h3"]["social_share"] == "y" and got["h3"]["sign_in"] == "y"
    assert got["h4"]["social_share"] == "n"
    assert got["h5"]["social_share"] == "n"
    assert got["h6"]["listing_id"] == "123456789" and got["h6"]["mpr_id"] == "x"
    assert got["h4"]["persist_listing_id"] is None


def test_role_ids(spark):
    df = hits(spark, [
        {"etl_ztg_id": "r1", "post_evar81": "b:1,a:22"},
        {"etl_ztg_id": "r2", "post_evar81": "o_9"},
        {"etl_ztg_id": "r3", "post_evar81": " 77 ", "post_channel": "Agent-Finder"},
        {"etl_ztg_id": "r4", "post_evar81": "77", "post_channel": "homes"},
        {"etl_ztg_id": "r5", "post_evar81": "null", "post_channel": "agent-finder"},
        {"etl_ztg_id": "r6", "post_evar81": "A-1100056|O:2100000"},
    ])
    got = by_id(web.with_role_ids(df))
    assert (got["r1"]["broker_advertiser_id"], got["r1"]["agent_advertiser_id"]) == ("1", "22")
    assert got["r2"]["office_advertiser_id"] == "9" and got["r2"]["agent_advertiser_id"] is None
    assert got["r3"]["agent_advertiser_id"] == "77"
    assert got["r4"]["agent_advertiser_id"] is None
    assert got["r5"]["agent_advertiser_id"] is None
    assert (got["r6"]["agent_advertiser_id"], got["r6"]["office_advertiser_id"]) == ("1100056", "2100000")


def test_property_status_new_tag_wins_then_legacy(spark):
    df = hits(spark, [
        {"etl_ztg_id": "s1", "post_evar117": " For_Sale ", "post_evar118": "foreclosure", "post_prop31": "ldp:for_rent"},
        {"etl_ztg_id": "s2", "post_evar117": "", "post_prop31": "ldp:for-sale"},
        {"etl_ztg_id": "s3", "post_evar117": None, "post_prop32": "srp:off_market:recently_sold"},
        {"etl_ztg_id": "s4", "post_prop31": "ldp:rentals"},
        {"etl_ztg_id": "s5", "post_evar117": "pending", "post_evar118": "xyz"},
        {"etl_ztg_id": "s6"},
    ])
    got = by_id(web.with_property_status(df))
    assert (got["s1"]["property_status"], got["s1"]["property_status_sub"]) == ("for sale", "foreclosure")
    assert (got["s2"]["property_status"], got["s2"]["property_status_sub"]) == ("for sale", "not available")
    assert (got["s3"]["property_status"], got["s3"]["property_status_sub"]) == ("not for sale", "recently sold")
    assert got["s4"]["property_status"] == "for rent"
    assert (got["s5"]["property_status"], got["s5"]["property_status_sub"]) == ("others", "not available")
    assert (got["s6"]["property_status"], got["s6"]["property_status_sub"]) == ("others", "not available")


def test_channels_and_pages(spark):
    df = hits(spark, [
        {"etl_ztg_id": "c1", "va_closer_id": " 14 ", "va_finder_id": "17", "post_prop40": "SRP-Map", "post_channel": "Marketing-x"},
        {"etl_ztg_id": "c2", "va_closer_id": "21", "va_finder_id": "", "post_prop40": None, "post_channel": None},
        {"etl_ztg_id": "c3", "va_closer_id": "15", "post_prop40": "ldp-quickview", "post_channel": "advice"},
    ])
    got = by_id(web.with_page_classes(web.with_channels(df)))
    c1 = got["c1"]
    assert (c1["marketing_channel"], c1["first_touch_marketing_channel"]) == ("paid social", "vanity url")
    assert (c1["corporate_view"], c1["kpi_channel_view"], c1["marketing_channel_group"], c1["paid_vs_organic"]) == (
        "total paid", "others", "total paid", "paid")
    assert (c1["page_type_group"], c1["site_section"]) == ("srp", "marketing")
    c2 = got["c2"]
    assert (c2["marketing_channel"], c2["corporate_view"], c2["first_touch_marketing_channel"]) == ("unknown", "unknown", "unknown")
    assert (c2["page_type_group"], c2["site_section"]) == ("others", "others")
    c3 = got["c3"]
    assert (c3["marketing_channel_group"], c3["paid_vs_organic"], c3["site_section"]) == ("others", "others", "news and insights")


def test_deeds_worked_examples(spark):
    cols = ["transaction_id", "latitude", "longitude", "property_house_number", "property_apartment_unit_number",
            "property_street_name", "property_zipcode", "sale_date", "recording_date"]
    rows = [
        ("d1", "034052235", "11824368L", "0012", "007", "005TH AVE", "900121234", "00000000", "20240105"),
        ("d2", "", "11824368}", None, None, "0 0 MAIN", "90012", "", "20240105"),
        ("d3", "12a", "1182436XL", "0", "", "MAPLE", "9", "-1", "20240105"),
        ("d3", "12a", "1182436XL", "0", "", "MAPLE", "9", "-1", "20240105"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = places.clean_deeds(df).collect()
    assert len(got) == 4
    d = {r["transaction_id"]: r for r in got}
    assert d["d1"]["latitude"] == 34.052235 and d["d1"]["longitude"] == -118.243683
    assert (d["d1"]["house_number"], d["d1"]["unit_number"], d["d1"]["street_name"], d["d1"]["zip5"]) == ("12", "7", "5TH AVE", "90012")
    assert d["d1"]["transfer_date"] == "20240105"
    assert d["d2"]["latitude"] is None and d["d2"]["longitude"] == -118.24368
    assert d["d2"]["street_name"] == " 0 MAIN" and d["d2"]["transfer_date"] == "99991231"
    assert d["d3"]["longitude"] is None and d["d3"]["house_number"] == "" and d["d3"]["transfer_date"] == "99991231"


def test_lead_identity_tiers_and_tiers(spark):
    cols = ("leadid string, leadidxleads string, sessionid string, listingid string, advertiserid string, contactvalue string, "
            "listingagentagentid string, listingofficeofficeid string, etl_rd_arrival_year string, etl_rd_arrival_month string, "
            "etl_rd_arrival_day string, etl_rd_arrival_hour string, fulfillmentproductbitmaskid int, hascobroke int, "
            "recipientcustomerid string, recipientcustomersalesforceaccountid string, mstleadsubmitdate string, mstleadsubmitdatetime string")
    zero = leads.ZERO_GUID
    rows = [
        ("g1", None, None, "L1", "A", "c@x", "1", "2", "2026", "03", "01", "09", 192, 0, "0A", "NA", "20260301", "03/01/2026 10:00:00.123"),
        ("g1", None, None, "L1", "A", "c@x", "1", "2", "2026", "03", "01", "10", 64, 0, "0A", "SF1", "20260301", "03/01/2026 10:00:00.123"),
        (zero, "x9", None, "L2", "A", None, None, None, "2026", "03", "02", "01", None, 1, "1-77", "", "20260302", "03/02/2026 11:00:00.000"),
        (None, "", "s1", "L3", None, "c@y", None, None, "2026", "03", "02", "01", 2048, 0, "", None, "20260302", "03/02/2026 11:00:00.000"),
        (None, None, "", "L3", None, "c@y", None, None, "2026", "03", "02", "01", 0, 0, "", None, "20260302", "bad"),
        (None, None, "", "L3", None, "c@y", None, None, "2026", "03", "02", "02", 0, 1, "", None, "20260302", "bad"),
    ]
    got = leads.dedupe_leads(spark.createDataFrame(rows, cols)).collect()
    by_tier = {}
    for r in got:
        by_tier.setdefault(r["identity_tier"], []).append(r)
    assert sorted(by_tier) == [1, 2, 3, 4] and all(len(v) == 1 for v in by_tier.values())
    t1, t2, t3, t4 = (by_tier[i][0] for i in (1, 2, 3, 4))
    assert t1["product_tier"] == "office standard" and t1["recipient_salesforce_account_id"] == "SF1"
    assert t1["mst_submit_datetime"] == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert t2["product_tier"] == "co-broke" and t2["recipient_legacy_account_id"] == "1-77"
    assert t2["recipient_salesforce_account_id"] is None
    assert t3["product_tier"] == "office showcase"
    assert t4["product_tier"] == "co-broke" and t4["mst_submit_datetime"] is None


def test_pattern_modes_and_conforming(spark):
    from ridgeline.functions.columns import conform_columns
    from ridgeline.plans import clicks

    tags = spark.createDataFrame([("ldp:contact:email",), ("nav:buy",), ("none",)], "__tag string")
    pats = spark.createDataFrame([(410, "contact:email"), (412, "contact:"), (440, "nav:buy")], "pattern_id int, pattern string")
    every = sorted(map(tuple, clicks.pattern_matches(tags, pats).collect()))
    first = sorted(map(tuple, clicks.pattern_matches(tags, pats, "first").collect()))
    assert every == [("ldp:contact:email", 410), ("ldp:contact:email", 412), ("nav:buy", 440)]
    assert first == [("ldp:contact:email", 410), ("nav:buy", 440)]
    df = spark.createDataFrame([(" For Sale ", "1"), (None, None)], "s string, d string")
    out = conform_columns(df, {"status": ("s", "lower_trim"), "shown": ("d", "flag")}, keep_raw=["status"]).collect()
    assert [tuple(r) for r in out] == [("for sale", " For Sale ", "y"), (None, None, "n")]


def test_unique_visitors_exact_and_sketch_agree(spark):
    from ridgeline.plans import analytics

    rows = [("2026-03-01", "web", f"v{i % 40}") for i in range(400)] + [("2026-03-01", "web", None), ("2026-03-02", "app", None)]
    hits = spark.createDataFrame(rows, "visit_date string, experience_type string, visitor_id string")
    exact = {(r[0], r[1]): r[2] for r in analytics.daily_unique_visitors(hits).collect()}
    sketch = {(r[0], r[1]): r[2] for r in analytics.daily_unique_visitors(hits, rsd=0.01).collect()}
    assert exact == {("2026-03-01", "web"): 40, ("2026-03-02", "app"): 0}
    assert abs(sketch[("2026-03-01", "web")] - 40) <= 1.2 and sketch[("2026-03-02", "app")] == 0
