"""Licence notices without the licence's name, with changed words, and without what they can't do without."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plantwatch.llm.license_scan import scan_licenses
from plantwatch.llm.license_texts import NOTICES


def test_notices_are_found_by_their_text(spark):
    text = {n.label: n.text for n in NOTICES}
    r = random.Random(2)
    filler = " ".join(r.choice(["the", "software", "of", "copies", "river", "shall", "above"]) for _ in range(900))
    changed = text["mit"].replace("without restriction, including", "with no restriction at all and including").replace("furnished", "given")
    cases = [
        (text["mit"], "mit"), (filler + text["mit"].upper() + filler, "mit"), (changed, "mit"), (text["bsd"], "bsd"),
        (text["bsd-3-clause"].replace("contributors", "members"), "bsd,bsd-3-clause"), (text["isc"], "isc"),
        (text["mit"].replace("hereby granted", "given"), ""), (text["bsd"].replace("binary forms", "other forms"), ""),
        (filler, ""), ("permission is hereby granted, free of charge, to enter the garden", ""), (None, ""), ("", ""),
        ("BSD 3-Clause License", "bsd-3-clause"), ("// SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
        ((text["mit"] + "\n") * 300 + text["isc"], "isc,mit"), (text["apache-2.0"], "apache,apache-2.0"), (text["gpl"], "gpl"),
        # all words of a notice in another order are no notice
        (text["mit"] * 0 + " ".join(sorted(text["mit"].split())) + " permission is hereby granted free of charge", ""),
    ]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string").withColumn("row", F.lit("own")).repartition(3)
    rows = {x["doc_id"]: x for x in scan_licenses(docs).collect()}
    assert [rows[k]["labels"] for k in range(len(cases))] == [labels for _, labels in cases]
    assert all((rows[k]["score"] > 0) == bool(labels) and 0 <= rows[k]["score"] <= 1 for k, (_, labels) in enumerate(cases))
    assert rows[0]["base_labels"] == "" and rows[0]["score"] == 1.0 and rows[0]["n_base"] == 0 and rows[15]["base_labels"] == "apache"
    assert scan_licenses(docs.limit(0)).count() == 0
