"""Builders, communities, their managers and agent profiles, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from ridgeline.plans import homes, profiles

T = [dt.datetime(2025, 1, d) for d in range(1, 9)]


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_builders(spark):
    columns = ["builderid", "builderdimkey", "bdxbuilderid", "buildernumber", "brandname", "reportingname", "corpname", "corpstate", "builderwebsite", "defaultleadsemail", "sendtocorponly", "isdeleted", "dateislive", "effectivefrom", "effectiveto", "createddate", "modifieddate"]

    def row(builder, key, **values):
        return tuple({"builderid": builder, "builderdimkey": key, **values}.get(c) for c in columns) + (T[0],)

    rows = [
        row("1", "9", brandname="Old"),
        row("1", "10", brandname=" New ", reportingname=" NEW ", isdeleted="1", createddate="2024-05-06 07:08:09.1230000", modifieddate=""),
        row("2", "3", sendtocorponly=""),
    ]
    got = by(homes.builders(spark.createDataFrame(rows * 2, ", ".join(f"{c} string" for c in columns) + ", etl_create_date timestamp")), "builder_id")
    assert len(got) == 2
    new = got["1"]
    assert (new.builder_dim_key, new.brand_name, new.reporting_name, new.is_deleted, new.modified_date) == ("10", "New", "new", "y", None)
    assert new.created_date == dt.datetime(2024, 5, 6, 7, 8, 9, 123000)
    assert (got["2"].is_deleted, got["2"].send_to_corp_only) == ("n", "n")


@pytest.fixture
def log(spark):
    columns = ["etl_ztg_id", "source", "propid", "mgmtid", "propname", "address1", "address2", "postalcode", "latitude", "longitude", "city", "state", "phone", "fax", "email", "numunits", "cityid", "ivrdisplocal", "ivrwhisper", "tfnassignmentid"]

    def row(id_, source, prop, created, updated, **values):
        return tuple({"etl_ztg_id": id_, "source": source, "propid": prop, **values}.get(c) for c in columns) + (created, updated)

    rows = [
        row("a", "rentals", "1", T[0], T[5], mgmtid="m1", phone="old"),
        row("b", "rentals", "1", T[1], None, mgmtid="m2", phone="own", city="Éastport", latitude="x"),
        row("c", "seniorhousing", "1", T[0], T[0], mgmtid="m2", cityid="7", phone="unused", ivrdisplocal="local"),
        row("d", "seniorhousing", "2", T[0], T[2], mgmtid="m2", cityid=None),
        row("e", "seniorhousing", "3", T[0], T[0], cityid="404"),
    ]
    return spark.createDataFrame(rows + rows[:2], ", ".join(f"{c} string" for c in columns) + ", createdate_datetime timestamp, lastupdated_datetime timestamp")


def test_communities(spark, log):
    details = [
        ("k1", "routing", "1", "routed", None, None, None, None, T[3]), ("k2", "routing", "1", "older", None, None, None, None, T[2]),
        ("k3", "contact", "1", None, "1", "new phone", None, T[2], None), ("k4", "contact", "1", None, "1", "z old phone", None, T[1], None),
        ("k5", "contact", "1", None, "3", "", None, T[1], None), ("k6", "contact", "1", None, "4", "other", None, T[1], None),
        ("k7", "city", "7", None, None, None, "Cedar Falls", None, T[1]), ("k8", "routing", "404", "nobody", None, None, None, None, T[3]),
    ]
    details = spark.createDataFrame(
        [(*d[:4], None, None, *d[4:7], "WA" if d[1] == "city" else None, *d[7:]) for d in details],
        "etl_ztg_id string, kind string, refid string, ivrdisplocal string, ivrwhisper string, tfnassignmentid string, contacttypeid string, value string, city string, state string, createdate_datetime timestamp, lastupdated_datetime timestamp",
    )
    found = homes.communities(log, details)
    got = by(found, "source", "community_id")
    assert found.count() == len(got) == 4
    rental, senior = got["rentals", "1"], got["seniorhousing", "1"]
    assert (rental.manager_id, rental.phone, rental.display_phone, rental.city, rental.latitude) == ("m2", "own", "routed", "éastport", None)
    assert (senior.phone, senior.email, senior.display_phone, senior.city, senior.state) == ("new phone", None, "local", "cedar falls", "wa")
    assert [got["seniorhousing", i].city for i in "23"] == [None, None]


def test_community_managers(log):
    got = {tuple(r)[:3]: r.last_modified_datetime for r in homes.community_managers(log).collect()}
    assert got == {("rentals", "m2", 1): None, ("seniorhousing", "m2", 2): T[2]}


def test_agent_profiles(spark):
    schema = (
        "etl_ztg_id string, fulfillment_id string, full_name string, role string, bio string, slogan string, zips array<string>, specialties array<string>, "
        "emails array<struct<type: string, value: string>>, phones array<struct<type: string, number: string>>, social_pages array<struct<link: string>>, "
        "mls array<struct<type: string, abbreviation: string, member_id: string, primary: string>>, "
        "office_mls array<struct<type: string, abbreviation: string, member_id: string, primary: string>>, "
        "broker_name string, average_rating double, meta__last_update_date_mst timestamp, etl_create_date timestamp"
    )
    old = ("a", "F1", "Old", None, "x", "x", [], None, None, None, None, None, None, None, None, T[0], T[0])
    new = (
        "b", "F1", "New", None, " ", None, ["1", None, "2"], [], [("FAR Profile", "a@x"), ("FAR Profile", "b@x"), (None, "c@x"), None], [("Toll Free", None)], [("p",)],
        [("A", "M", "1", "true"), ("A", "M", "1", "true"), ("A", "N", "2", "true"), ("A", "N", None, "true"), ("A", "O", "3", "false")], [("O", "M", "9", "true")], "B", 4.5, T[2], T[2],
    )
    late = ("c", *old[1:15], T[7], T[7])
    got = profiles.agent_profiles(spark.createDataFrame([old, new, new, late], schema), dt.date(2025, 1, 5)).collect()
    assert sorted(r.primary_mls_set_id for r in got) == ["A-M-1", "A-N-2"]
    for r in got:
        assert (r.full_name, r.has_bio, r.has_slogan, r.zips, r.specialties, r.email_far_profile, r.phone_toll_free) == ("New", "n", "n", "1|2", "", "b@x", None)
        assert (r.primary_office_mls_set_id, r.social_page) == ("O-M-9", "p")
    first = profiles.agent_profiles(spark.createDataFrame([old, new], schema), dt.date(2025, 1, 1)).collect()
    assert [(r.full_name, r.zips, r.primary_mls_set_id) for r in first] == [("Old", "", None)]
