"""JSON documents carry exactly the profile and candidate data, and the files are written."""

from __future__ import annotations

import glob
import json
import os

from graphlens.plans import profiles
from tests.compare import sql_rows


def test_profile_documents(spark, odd, out_dir):
    docs = {r.id: json.loads(r.document) for r in profiles.export_profiles_json(spark, odd, out_dir).collect()}
    _, rows = sql_rows(odd, profiles.DISEASE_PROFILES_SQL)
    assert set(docs) == {r[0] for r in rows}
    for disease_id, name, *arrays in rows:
        doc = docs[disease_id]
        assert doc.pop("_id") == disease_id and doc.pop("name") == name
        expected = {code: list(values) for code, values in zip(("CtD", "CpD", "DaG", "DlA"), arrays) if values}
        assert doc == expected
    written = glob.glob(os.path.join(out_dir, "json", "*.txt"))
    assert sum(1 for path in written for _ in open(path, encoding="utf-8")) == len(docs)
