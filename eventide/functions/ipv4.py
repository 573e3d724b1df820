"""IPv4 text to number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DOTTED = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def _from_parts(ip: Column, parts: Column) -> Column:
    octets = F.transform(parts, lambda p: p.cast("int"))
    number = F.aggregate(octets, F.lit(0).cast("bigint"), lambda acc, o: acc * 256 + o)
    return F.when(ip.rlike(_DOTTED) & F.forall(octets, lambda o: o <= 255), number)


def ipv4_to_long(ip: Column) -> Column:
    """a.b.c.d with each part 0..255 as a*2^24 + b*2^16 + c*2^8 + d, else null."""
    return _from_parts(ip, F.split(ip, r"\.", -1))


def with_ipv4_number(df: DataFrame, ip_col: str, out_col: str) -> DataFrame:
    """``df`` plus ``out_col``, the number of the address in ``ip_col``; the
    address is split once per row."""
    parts = df.withColumn("_ip_parts", F.split(F.col(ip_col), r"\.", -1))
    return parts.withColumn(out_col, _from_parts(F.col(ip_col), F.col("_ip_parts"))).drop("_ip_parts")
