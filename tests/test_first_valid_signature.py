"""An undated signature does not keep a later, dated one from signing the mandate."""

import datetime as dt

from gridbook.operators.mandate_requests import mandate_sign
from tests.tables import make


def test_dated_signature_signs(spark):
    mandates = make(spark, "bank_contract", [{"bank_contract_id": 1, "document_key": "K", "status": "PENDING"}])
    day = dt.date(2024, 3, 1)
    signatures = spark.createDataFrame([(1, "K", None), (2, "K", day), (3, "K", day), (4, "K", None)], "signature_id long, document_key string, signed_date date")
    out = mandate_sign(signatures, mandates)
    assert {r.signature_id: (r.outcome, list(r.errors)) for r in out.results.collect()} == {
        1: ("REJECTED", ["NO_SIGNED_DATE"]), 2: ("SIGNED", []), 3: ("REJECTED", ["ALREADY_SIGNED"]), 4: ("REJECTED", ["ALREADY_SIGNED", "NO_SIGNED_DATE"])}
    assert [(r.bank_contract_id, r.signed_date) for r in out.mandates.collect()] == [(1, day)]
