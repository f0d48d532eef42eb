"""Card identity groups link transitively and compare text after trimming and
lower-casing."""

from __future__ import annotations

from datetime import date

from starloom.plans.identity import identity_groups


def test_links_are_transitive(spark):
    # Made-up holders: 1 and 2 share a name and birth date, 2 and 3 share an
    # address (with other case and spaces), 4 shares nothing, 5 has nulls only.
    rows = [
        (1, "Lee", date(1980, 1, 1), "1 Oak St", 100),
        (2, " LEE ", date(1980, 1, 1), "9 Elm Rd", 200),
        (3, "Kim", date(1990, 5, 5), "9 elm rd  ", 200),
        (4, "Kim", date(1991, 5, 5), "7 Ash Way", 300),
        (5, None, None, None, None),
        (3, "Kim", date(1990, 5, 5), "9 elm rd  ", 200),
    ]
    df = spark.createDataFrame(rows, "cc_num long, last string, dob date, street string, zip long")
    got = {r["cc_num"]: (r["group_id"], r["group_size"]) for r in identity_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}
