"""Short stand-in contracts built from the shared orders, customer and nation tables.

They exercise every amount spelling the cleaning rules care about (no amount,
bare 'VALOR:', a second amount, the usual 'R$') on a table that grows with the
order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed text of every order contract: an accented heading (deleted by cleaning).
HEADING = "CONTRATAÇÃO DE SERVIÇOS"


def brazilian_number(amount) -> F.Column:
    """Format a decimal as '1.234.567,89': dots between thousands, comma decimals."""
    return F.translate(F.format_number(amount, 2), ",.", ".,")


def order_contracts(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """One raw contract per order; customer and nation joined when they match.

    Customer and nation are dimension tables: the nation side has a fixed size
    and is broadcast; customer joins by key with a normal shuffle join that AQE
    may turn into a broadcast when it is small.
    """
    o = orders.select("o_orderkey", "o_custkey", "o_totalprice", "o_orderpriority")
    c = customer.select("c_custkey", "c_nationkey", "c_mktsegment")
    n = nation.select("n_nationkey", "n_name")
    joined = o.join(c, o.o_custkey == c.c_custkey, "left").join(
        F.broadcast(n), F.col("c_nationkey") == n.n_nationkey, "left"
    )
    x = F.coalesce(F.col("o_totalprice"), F.lit(0.0)).cast("decimal(18,2)") * F.lit(4)
    written = brazilian_number(x)
    clause = (
        F.when(F.pmod("o_orderkey", F.lit(10)) == 0, F.lit("SEM VALOR."))
        .when(F.pmod("o_orderkey", F.lit(10)) == 1, F.concat(F.lit("VALOR: "), written, F.lit(".")))
        .when(
            F.pmod("o_orderkey", F.lit(10)) == 2,
            F.concat(F.lit("R$ "), written, F.lit(". VALOR MENSAL: R$ 1.000,00.")),
        )
        .otherwise(F.concat(F.lit("R$ "), written, F.lit(".")))
    )
    raw_content = F.concat(
        F.lit(HEADING + "\t\n"),
        F.coalesce(F.col("c_mktsegment"), F.lit("")),
        F.lit(" "),
        F.coalesce(F.col("o_orderpriority"), F.lit("")),
        F.lit(" "),
        clause,
    )
    return joined.select(
        F.format_string("CNT-%09d", F.col("o_orderkey")).alias("contract_id"),
        F.col("n_name").alias("agency_name"),
        raw_content.alias("raw_content"),
    )
