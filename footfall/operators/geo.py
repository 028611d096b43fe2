"""IPv4 geolocation: matching addresses to CIDR blocks as an equi-join.

A block ``(network, mask)`` matches an address when the mask is 9-32 and the
address with its low ``32 - mask`` bits cleared equals ``network``.  Blocks may
overlap, and then every overlapping block matches.

Spark has no range join, so the lookup is an equi-join on a bucket key: the
address's /24 prefix (``ip >> 8``).  Each usable block is listed once for every
/24 bucket it covers -- a /24 or longer block covers one, a /16 covers 256, a /9
covers 32768 -- and the join condition then checks the prefix exactly.  The
expanded block table is bounded by the size of the IPv4 space times the overlap
depth and does not grow with traffic.  The address side is not multiplied at
all, and one bucket holds at most 256 distinct addresses, so no join key can be
hot however skewed the traffic is.

The expanded table is broadcast only when its measured row count is under
``MAX_BROADCAST_BUCKETS``; beyond that the join shuffles both sides on the
bucket key.  Every policy looks up *distinct* addresses first and joins the
result back to the rows, so a busy address costs one lookup.  Rows that come out
of a join or window would be computed twice for this; callers then pass the
input of that step as ``among``, and its addresses are looked up instead.  The
join back is a plain equi join on the address text; AQE broadcasts the lookup
when its measured size is small and splits skewed partitions of the big side
otherwise.

Three policies keep the row semantics the jobs need:

* :func:`geolocate_all` -- every row kept, once per matching block, or once with
  NULL location when the address is not IPv4 or matches nothing;
* :func:`geolocate_collapsed` -- non-IPv4 rows dropped, one row per input row,
  each location column the smallest non-NULL value over the matching blocks;
* :func:`geolocate_matched` -- only rows whose address matches, once per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.ipv4 import block_size, ipv4_to_long, is_ipv4, network_of

MIN_MASK = 9
MAX_MASK = 32
MAX_ADDRESS = (1 << 32) - 1
#: Addresses share a join bucket when they agree above the low 8 bits.
BUCKET_SHIFT = 8
#: Largest expanded block table (rows, one per block and /24 bucket) that is
#: broadcast; about 60 MB of rows with names.
MAX_BROADCAST_BUCKETS = 400_000

BLOCK_COLUMNS = ("country_name", "subdivision_1_name", "city_name", "postal_code")


def usable_blocks(blocks: DataFrame, columns: Sequence[str] = BLOCK_COLUMNS) -> DataFrame:
    """Blocks that can match some address, one row per /24 bucket they cover.

    A block outside mask 9-32, outside the 32-bit range, or with host bits set
    in ``network`` can never satisfy the match rule and is left out.
    """
    net, mask = F.col("network"), F.col("mask")
    ok = (mask.between(MIN_MASK, MAX_MASK) & net.between(0, MAX_ADDRESS)
          & (network_of(net, mask) == net))
    first = F.shiftright(net, BUCKET_SHIFT)
    last = F.shiftright(net + block_size(mask) - 1, BUCKET_SHIFT)
    return (blocks.where(ok)
            .select("network", "mask", *columns)
            .withColumn("_bucket", F.explode(F.sequence(first, last))))


def expanded_size(blocks: DataFrame) -> int:
    """Rows of :func:`usable_blocks` (one per block and /24 bucket), from one aggregate."""
    net, mask = F.col("network"), F.col("mask")
    ok = (mask.between(MIN_MASK, MAX_MASK) & net.between(0, MAX_ADDRESS)
          & (network_of(net, mask) == net))
    buckets = F.call_function("shiftleft", F.lit(1).cast("long"),
                              F.greatest(F.lit(32 - BUCKET_SHIFT) - mask, F.lit(0)))
    row = blocks.where(ok).agg(F.coalesce(F.sum(buckets), F.lit(0)).alias("n")).first()
    return int(row["n"])


def match_addresses(addresses: DataFrame, ip_col: str, blocks: DataFrame,
                    columns: Sequence[str] = BLOCK_COLUMNS,
                    keep_unmatched: bool = False) -> DataFrame:
    """Addresses of ``addresses[ip_col]`` paired with every matching block.

    Output: ``ip_col``, ``_ip_long``, ``network``, ``mask`` and ``columns``.
    By default only valid IPv4 addresses with a match appear; with
    ``keep_unmatched`` every input row appears, with NULL block columns when
    it is not IPv4 or matches nothing (a left join whose condition holds the
    prefix test, so no second pass over the addresses is needed).  Callers
    pass distinct addresses.
    """
    # Other texts have no bucket; negative ones, which no block has, spread them.
    spread = -1 - F.pmod(F.xxhash64(ip_col), F.lit(1 << 20))
    ips = (addresses.select(ip_col)
           .withColumn("_ip_long", ipv4_to_long(F.col(ip_col)))
           .withColumn("_bucket", F.coalesce(F.shiftright("_ip_long", BUCKET_SHIFT), spread)))
    expanded = usable_blocks(blocks, columns).withColumnRenamed("_bucket", "_block_bucket")
    cond = ((ips["_bucket"] == expanded["_block_bucket"])
            & (network_of(ips["_ip_long"], expanded["mask"]) == expanded["network"]))
    # The planner estimates the expanded table as small as the block table, so
    # its size is measured: broadcast only under a proven bound, otherwise a
    # shuffle join on the bucket key.
    if expanded_size(blocks) <= MAX_BROADCAST_BUCKETS:
        expanded = F.broadcast(expanded)
    else:
        expanded = expanded.hint("merge")
    if keep_unmatched:
        joined = ips.join(expanded, cond, "left")
    else:
        joined = ips.where(F.col("_ip_long").isNotNull()).join(expanded, cond, "inner")
    return joined.select(ip_col, "_ip_long", "network", "mask", *columns)


def _distinct_addresses(df: DataFrame, ip_col: str) -> DataFrame:
    return df.select(ip_col).where(F.col(ip_col).isNotNull()).distinct()


def geolocate_all(df: DataFrame, ip_col: str, blocks: DataFrame,
                  columns: Sequence[str] = ("country_name", "city_name", "postal_code"),
                  among: DataFrame | None = None) -> DataFrame:
    """Keep every row; one copy per matching block, or one with NULL location."""
    source = df if among is None else among
    lookup = match_addresses(_distinct_addresses(source, ip_col), ip_col, blocks, columns)
    return df.join(lookup.select(ip_col, *columns), ip_col, "left")


def geolocate_collapsed(df: DataFrame, ip_col: str, blocks: DataFrame,
                        names: Mapping[str, str] | None = None,
                        keep_invalid: bool = False, among: DataFrame | None = None) -> DataFrame:
    """Drop non-IPv4 rows; add the smallest non-NULL name per column over matches.

    ``names`` maps output column to block column, by default country, state and
    city.  Each column is minimised separately, so values may come from
    different overlapping blocks.  With ``keep_invalid`` rows whose address is
    not IPv4 stay, with NULL names.
    """
    names = dict(names or {"country": "country_name", "state": "subdivision_1_name",
                           "city": "city_name"})
    valid = df if keep_invalid else df.where(is_ipv4(F.col(ip_col)))
    source = valid if among is None else among
    matches = match_addresses(_distinct_addresses(source, ip_col), ip_col, blocks,
                              sorted(set(names.values())))
    lookup = matches.groupBy(ip_col).agg(
        *[F.min(src).alias(out) for out, src in names.items()])
    return valid.join(lookup, ip_col, "left")


def geolocate_matched(df: DataFrame, ip_col: str, blocks: DataFrame,
                      columns: Sequence[str] = ("country_name", "city_name", "postal_code"),
                      among: DataFrame | None = None) -> DataFrame:
    """Only rows whose address matches a block, once per matching block."""
    valid = df.where(is_ipv4(F.col(ip_col)))
    source = valid if among is None else among
    lookup = match_addresses(_distinct_addresses(source, ip_col), ip_col, blocks, columns)
    return valid.join(lookup.select(ip_col, *columns), ip_col, "inner")


def longest_prefix(addresses: DataFrame, ip_col: str, blocks: DataFrame,
                   columns: Sequence[str] = BLOCK_COLUMNS) -> DataFrame:
    """One row per valid IPv4 address with its most specific matching block.

    Two different blocks of equal mask cannot both match one address, so the
    largest mask identifies a single block.  Unmatched addresses get NULLs.
    """
    valid = _distinct_addresses(addresses, ip_col).where(is_ipv4(F.col(ip_col)))
    matches = match_addresses(valid, ip_col, blocks, columns, keep_unmatched=True)
    return (matches.groupBy(ip_col)
            .agg(F.max_by(F.struct("network", "mask", *columns), F.col("mask")).alias("_b"))
            .select(ip_col, "_b.*"))
