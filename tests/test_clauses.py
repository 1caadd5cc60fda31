"""Labelled clauses, contractor shares, and the choice of a contract's current version."""

import datetime as dt

import pytest

from contractlens.functions import amounts
from contractlens.operators import clauses, versions

RAW = "contract_id string, agency_name string, raw_content string, published_at timestamp, received_at timestamp"


def _clauses(spark, text):
    return tuple(clauses.extract_clauses(spark.createDataFrame([("c", text)], "contract_id string, raw_content string")).first())[1:]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("OBJETO: Obras. Contratada: Sol S.A. PROCESSO: 1/2026. PRAZO: 12 Meses. ASSINATURA: 29/02/2024",
         ("Obras", "Sol S.A", "1/2026", 12, dt.date(2024, 2, 29))),
        ("SUBOBJETO: x. objeto:\xa0a.b VALOR 3. EMPRESA: Um CONTRATADA: Dois", ("a.b", "Um", None, None, None)),
        ("OBJETO: um\rdois VIGÊNCIA: 1 mês\nASSINATURA: 30/02/2024", ("um", None, None, 1, None)),
        ("OBJETO: . OBJETO: b. VIGÊNCIA: 99999999999 meses. ASSINATURA: 1/2/2024", (None,) * 5),
        ("OBJETO: valor VALORES. PRAZO: doze meses", ("valor VALORES", None, None, None, None)),
        ("", (None,) * 5),
        (None, (None,) * 5),
    ],
)
def test_clauses(spark, text, expected):
    assert _clauses(spark, text) == expected


def test_long_text_without_an_end(spark):
    assert len(_clauses(spark, "OBJETO: " + "palavra " * 50_000)[0]) == 8 * 50_000 - 1


def test_shares_merge_spellings_and_sum_to_one(spark):
    rows = [("São João", "Sol", 1.0), ("SAO  JOAO", "SOL ", 2.0), ("sao joao", None, 1.0), ("B", "Sol", 0.0)]
    current = spark.createDataFrame(rows, "agency_name string, contractor string, estimated_value double")
    assert sorted(map(tuple, clauses.contractor_shares(current).collect()), key=str) == [
        ("B", "SOL", 1, 0.0, None), ("SAO JOAO", "SOL", 2, 3.0, 0.75), ("SAO JOAO", None, 1, 1.0, 0.25),
    ]


def test_current_version_is_the_latest_one_whatever_ties(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [
        ("a", "x", "R$ 9,00", early, late), ("a", "x", "R$ 1,00", late, early),
        # Equal times: the greatest text, then the greatest agency; nulls are lowest.
        ("b", "x", "R$ 5,00", late, late), ("b", "y", "R$ 7,00", late, late), ("b", "w", "R$ 7,00", late, late), ("b", "z", None, late, late),
        ("c", None, None, None, late), (None, "x", "R$ 1,00", late, late),
    ]
    raw = spark.createDataFrame(rows, RAW)
    current = versions.current_contracts(raw, amount=amounts.amount_text("raw_content"))
    got = {r["contract_id"]: (r["agency_name"], r["estimated_value"], r["amount"]) for r in current.collect()}
    assert got == {"a": ("x", 1.0, "1,00"), "b": ("y", 7.0, "7,00"), "c": (None, 0.0, None)}
