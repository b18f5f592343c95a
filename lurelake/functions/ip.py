"""Address expressions built from Spark built-ins.

Spark has no address type, so an address is turned into a sortable text key:
``'4'`` plus 8 lower-case hex digits for IPv4, ``'6'`` plus 32 hex digits for
IPv6.  Within a family the keys have one width, so text order is numeric order,
and the family digit keeps IPv4 and IPv6 apart.  Invalid text gives NULL.

The expressions are written with higher-order array functions over staged
columns, so that each input is parsed once and the expressions stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.constants import PRIVATE_IP_PATTERN

# Bits of the address used as the equi-join bucket of range joins.
V4_BUCKET_HEX = 4   # top 16 bits
V6_BUCKET_HEX = 8   # top 32 bits

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_V4_RE = rf"^{_OCTET}[.]{_OCTET}[.]{_OCTET}[.]{_OCTET}$"
_V4_TAIL_RE = r":[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}$"


def ipv4_hex(c: Column) -> Column:
    """Eight hex digits of a dotted IPv4 address; NULL unless four octets 0-255 without leading zeros.

    Plain regular-expression extracts (no lambda functions), so the common
    IPv4 case stays inside generated code.
    """
    octets = [F.lpad(F.lower(F.hex(F.regexp_extract(c, _V4_RE, 1 + i).cast("int"))), 2, "0") for i in range(4)]
    return F.when(c.rlike(_V4_RE), F.concat(*octets))


# 32 hex digits of an IPv6 text whose groups are ``{g}`` (split on ':') and
# whose text is ``{t}``: the single '::' (the first empty group) becomes as
# many zero groups as are missing.
_V6_SQL = """
CASE WHEN {t} RLIKE '^[0-9a-f:]+$'
      AND forall({g}, x -> length(x) <= 4)
      AND (CASE WHEN {t} LIKE '%::%'
                THEN {t} NOT LIKE '%::%::%' AND {t} NOT LIKE '%:::%'
                     AND {t} NOT RLIKE '^:[^:]' AND {t} NOT RLIKE '[^:]:$'
                     AND size(filter({g}, x -> x != '')) <= 7
                ELSE size({g}) = 8 AND NOT array_contains({g}, '')
           END)
     THEN array_join(transform({g}, (x, i) ->
            CASE WHEN x != '' THEN lpad(x, 4, '0')
                 WHEN i + 1 = array_position({g}, '')
                 THEN repeat('0000', 8 - size(filter({g}, y -> y != '')))
                 ELSE '' END), '')
END
"""


def with_ip_key(df: DataFrame, col: str, out: str = "ip_key") -> DataFrame:
    """Add the sortable family-tagged key of address column ``col`` as ``out``.

    The key is built in steps (lower-cased text, IPv4 tail rewritten as two
    hex groups, groups split once), each a column of its own, so every row
    parses its address once and the expressions stay small.
    """
    low = F.lower(F.col(col))
    staged = df.withColumn("_ipk_low", low)
    tail_hex = ipv4_hex(F.regexp_extract(F.col("_ipk_low"), r"([^:]*)$", 1))
    staged = staged.withColumn(
        "_ipk_t",
        F.when(
            F.col("_ipk_low").rlike(_V4_TAIL_RE),
            F.concat(
                F.regexp_extract(F.col("_ipk_low"), r"^(.*:)[^:]*$", 1),
                F.substring(tail_hex, 1, 4), F.lit(":"), F.substring(tail_hex, 5, 4),
            ),
        ).otherwise(F.col("_ipk_low")),
    ).withColumn("_ipk_g", F.split(F.col("_ipk_t"), ":", -1))
    v6 = F.expr(_V6_SQL.format(t="`_ipk_t`", g="`_ipk_g`"))
    key = F.when(F.col("_ipk_low").contains(":"), F.concat(F.lit("6"), v6)).otherwise(
        F.concat(F.lit("4"), ipv4_hex(F.col("_ipk_low")))
    )
    return staged.withColumn(out, key).drop("_ipk_low", "_ipk_t", "_ipk_g")


def key_family(key: Column) -> Column:
    return F.substring(key, 1, 1)


def key_bucket(key: Column) -> Column:
    """Numeric prefix bucket of an address key, for equi-join on ranges."""
    width = F.when(key_family(key) == "4", F.lit(V4_BUCKET_HEX)).otherwise(F.lit(V6_BUCKET_HEX))
    return F.conv(F.substring(key, F.lit(2), width), 16, 10).cast("bigint")


def is_private_ip(ip: Column) -> Column:
    """Text-prefix test for private, loopback and ``::1`` addresses."""
    return F.coalesce(ip.rlike(PRIVATE_IP_PATTERN), F.lit(False))
