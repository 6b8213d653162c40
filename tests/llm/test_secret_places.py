"""Places of secrets over a whole table, against Python's regular expressions."""

from __future__ import annotations

import hashlib
import re

import pytest

from custpulse.llm.secrets import document_secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def places(text):
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    for rank, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 18), (2, "hex", "[0-9a-f]+", 16)):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [place for _, _, place in sorted(found)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_places_equal_a_search_of_each_text(spark, data_root, tables):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{tables}/documents.parquet").collect()}
    found = document_secrets(spark, f"{data_root}/{tables}").collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert any(r.spans for r in found)
    for r in found:
        expected = places(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [p for p in r.spans.split(",") if p and not p.startswith("value")] == expected
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(p.startswith(k) for p in expected) for k in ("assign", "access", "hex"))
