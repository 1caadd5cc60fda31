"""Cleaning, amount and tier rules on hand-derived edge cases."""

import pytest

from contractlens.operators.cleaning import clean_contracts, extract_amounts

# Made-up contract texts covering whitespace, markers, bounds and float32 rounding.
CASES = [
    ("Obra.\r\n\tVALOR: R$ 250.000,00", "Obra. VALOR: R 250.000,00", 250000.0, "MEDIUM"),
    ("VALOR:7,25", "VALOR:7,25", 7.25, "LOW"),
    ("Valor: 7,25", "Valor: 7,25", 0.0, "LOW"),
    ("R$ 100.000,00", "R 100.000,00", 100000.0, "LOW"),
    ("R$ 100.000,01", "R 100.000,01", 100000.0078125, "MEDIUM"),
    ("R$ 1.000.000,00", "R 1.000.000,00", 1000000.0, "MEDIUM"),
    ("R$ 1.000.000,03", "R 1.000.000,03", 1000000.0, "MEDIUM"),
    ("R$ 1.000.000,04", "R 1.000.000,04", 1000000.0625, "HIGH"),
    ("R$ 500", "R 500", 0.0, "LOW"),
    ("R$  7,25", "R 7,25", 0.0, "LOW"),
    ("R$ 7,25", "R7,25", 0.0, "LOW"),
    ("R$ 7,25 e R$ 2.000.000,00", "R 7,25 e R 2.000.000,00", 7.25, "LOW"),
    ("R$ 7,250.00", "R 7,250.00", 7.25, "LOW"),
    ("-R$ 7,25", "-R 7,25", 7.25, "LOW"),
    ("apoio à gestão (10%)", "apoio  gesto 10", 0.0, "LOW"),
    ("@#!", "", 0.0, "LOW"),
    (None, None, 0.0, "LOW"),
    ("x\x0b\x0cy\U0001F600z", "x yz", 0.0, "LOW"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [(f"c{i}", "agency", text) for i, (text, *_rest) in enumerate(CASES)]
    raw = spark.createDataFrame(rows, "contract_id string, agency_name string, raw_content string")
    return {r["contract_id"]: r for r in clean_contracts(raw).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_edge_case(cleaned, i):
    text, want_clean, want_value, want_tier = CASES[i]
    row = cleaned[f"c{i}"]
    assert row["cleaned_content"] == want_clean
    assert row["estimated_value"] == want_value
    assert row["risk_level"] == want_tier


def test_exact_money_changes_tier_at_bound(spark):
    raw = spark.createDataFrame(
        [("a", None, "R$ 1.000.000,03"), ("b", None, "R$ 100.000,00"), ("c", None, "nada")],
        "contract_id string, agency_name string, raw_content string",
    )
    got = {r["contract_id"]: r for r in clean_contracts(raw, exact_money=True).collect()}
    assert got["a"]["risk_level"] == "HIGH"
    assert got["b"]["risk_level"] == "LOW"
    assert str(got["c"]["estimated_value"]) == "0.00"


def test_amount_columns(spark):
    raw = spark.createDataFrame(
        [("a", "R$ 1.234,56"), ("b", None), ("c", "R$ " + "9" * 30 + ",00")], "contract_id string, raw_content string"
    )
    got = {r["contract_id"]: r for r in extract_amounts(raw).collect()}
    assert got["a"]["amount_text"] == "1.234,56"
    assert got["a"]["amount_float"] == 1234.56005859375
    assert str(got["a"]["amount_exact"]) == "1234.56"
    assert got["b"]["amount_text"] is None and got["b"]["amount_float"] is None
    assert got["c"]["amount_exact"] is None


def test_cleaning_plan_stays_native(spark):
    raw = spark.createDataFrame([("a", "b", "c")], "contract_id string, agency_name string, raw_content string")
    plan = clean_contracts(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
