"""IP-to-country blocks and the longest-prefix lookup.

The block list (``a.b.c.d/len<TAB>CC``) may nest: a /12 over /16s, /24s
inside /16s.  An address takes the country of the most specific block that
contains it.  Rather than probing prefixes per row, the blocks are flattened
once into disjoint segments that each carry the winning country; the fact
rows then need one equi-join on the address's /16 bucket plus a range check,
which plans as a broadcast hash join and never shuffles the facts.

Flattening touches only the small block table.  Its windows are partitioned
by the /8 of the address, with every /8 edge inside a block added as a cut,
so no step sorts the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.dims import UNKNOWN
from adloom.functions.ipv4 import dotted_to_long
from adloom.operators.broadcast import broadcast_if_small
from adloom.session import content_key, derived_table

ADDRESS_SPACE = 1 << 32
BUCKET_BITS = 16  # facts meet segments on address >> 16
SLICE_BITS = 24  # windows over the block table are partitioned by address >> 24
NULL_BUCKETS = 64  # never-matching join keys that spread rows without an address


def _shr(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _shl(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def cidr_ranges(cidr_lines: DataFrame) -> DataFrame:
    """Clean inclusive ranges, one per distinct block.

    A valid line has two tab-separated fields: ``a.b.c.d/len`` (four parts
    0-255, length 0-32, no spaces) and a non-blank country.  The base address
    is masked to its network.  A block listed twice keeps the smallest
    upper-cased country.
    """
    parts = F.split(F.col("line"), "\t")
    block = F.get(parts, 0)
    country = F.get(parts, 1)
    shaped = block.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+/[0-9]+$")
    address = dotted_to_long(F.substring_index(block, "/", 1))
    length = F.substring_index(block, "/", -1).try_cast("int")
    valid = (
        (F.size(parts) == 2)
        & shaped
        & address.isNotNull()
        & length.between(0, 32)
        & (F.trim(country) != "")
    )
    host_bits = F.lit(32) - F.col("prefix_len")
    parsed = (
        cidr_lines.filter(valid)
        .select(address.alias("address"), length.alias("prefix_len"), F.upper(country).alias("country"))
        .select(
            _shl(_shr(F.col("address"), host_bits), host_bits).alias("ip_start"),
            "prefix_len",
            "country",
        )
    )
    return (
        parsed.groupBy("ip_start", "prefix_len")
        .agg(F.min("country").alias("country"))
        .select(
            "ip_start",
            (F.col("ip_start") + _shl(F.lit(1).cast("long"), F.lit(32) - F.col("prefix_len")) - 1).alias("ip_end"),
            "prefix_len",
            "country",
        )
    )


def geo_segments(blocks: DataFrame) -> DataFrame:
    """Disjoint segments of covered addresses with their most specific block.

    Cuts are every block start, every block end + 1 and every /8 edge inside
    a block.  Between two cuts the set of covering blocks does not change, so
    the block that contains a segment's first address with the longest prefix
    wins the whole segment.  Columns: ``seg_start, seg_end, country,
    prefix_len``.  Uncovered stretches give no row.
    """
    slice_size = 1 << SLICE_BITS
    starts = blocks.select(F.col("ip_start").alias("cut"))
    ends = blocks.select((F.col("ip_end") + 1).alias("cut"))
    edges = blocks.select(
        F.explode(
            F.sequence(_shr(F.col("ip_start"), F.lit(SLICE_BITS)) + 1, _shr(F.col("ip_end"), F.lit(SLICE_BITS)))
        ).alias("slice")
    ).select((F.col("slice").cast("long") * slice_size).alias("cut"))
    cuts = starts.unionByName(ends).unionByName(edges).filter(F.col("cut") < ADDRESS_SPACE).distinct()
    by_slice = Window.partitionBy(_shr(F.col("cut"), F.lit(SLICE_BITS))).orderBy("cut")
    slice_end = (_shr(F.col("cut"), F.lit(SLICE_BITS)) + 1) * slice_size
    segments = cuts.select(
        F.col("cut").alias("seg_start"),
        (F.coalesce(F.lead("cut").over(by_slice), slice_end) - 1).alias("seg_end"),
    )
    # Probe each segment start against every possible prefix length (at most
    # 33 rows per segment) with an equi-join on (length, network).
    probes = segments.select("*", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("prefix_len")).select(
        "*", _shr(F.col("seg_start"), F.lit(32) - F.col("prefix_len")).alias("network")
    )
    keyed_blocks = blocks.select(
        "prefix_len", _shr(F.col("ip_start"), F.lit(32) - F.col("prefix_len")).alias("network"), "country"
    )
    matched = probes.join(broadcast_if_small(keyed_blocks), ["prefix_len", "network"], "inner")
    best = matched.groupBy("seg_start", "seg_end").agg(
        F.max_by(F.struct("country", "prefix_len"), F.col("prefix_len")).alias("best")
    )
    return best.select("seg_start", "seg_end", "best.country", "best.prefix_len")


def disjoint_geo_ranges(blocks: DataFrame) -> DataFrame:
    """Maximal non-overlapping ranges over which the longest-prefix country is constant.

    Touching segments of one country are merged.  A segment continues the
    range of the segment that ends right before it with the same country
    (found by an equi-join).  Range starts are carried forward within each /8
    slice; for a slice that opens inside a range, the start comes from the
    slices before it, read from a summary of at most 256 rows.
    """
    segs = geo_segments(blocks)
    prev = segs.select((F.col("seg_end") + 1).alias("seg_start"), F.col("country").alias("_prev_country"))
    flagged = segs.join(prev, "seg_start", "left").select(
        "seg_start",
        "seg_end",
        "country",
        ((F.col("_prev_country").isNull()) | (F.col("_prev_country") != F.col("country"))).alias("opens"),
        _shr(F.col("seg_start"), F.lit(SLICE_BITS)).alias("slice"),
    )
    in_slice = Window.partitionBy("slice").orderBy("seg_start").rowsBetween(Window.unboundedPreceding, 0)
    carried = flagged.select("*", F.max(F.when(F.col("opens"), F.col("seg_start"))).over(in_slice).alias("_open"))
    # One row per /8 slice (at most 256): the last range start seen up to and
    # including that slice, for slices that begin mid-range.
    summary = flagged.groupBy("slice").agg(F.max(F.when(F.col("opens"), F.col("seg_start"))).alias("_last"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = summary.select("slice", F.max("_last").over(before).alias("_carry"))
    ranged = carried.join(carry_in, "slice", "left").select(
        F.coalesce(F.col("_open"), F.col("_carry")).alias("range_start"), "seg_end", "country"
    )
    return ranged.groupBy("range_start").agg(
        F.max("seg_end").alias("range_end"), F.first("country").alias("country")
    )


def bucket_ranges(ranges: DataFrame, start: str = "range_start", end: str = "range_end", country: str = "country",
                  prefix: str | None = None) -> DataFrame:
    """Disjoint inclusive ranges exploded over the /16 buckets they touch.

    Disjoint ranges give at most 65,536 + 2 x ranges rows, whatever the data.
    """
    return ranges.select(
        F.explode(F.sequence(_shr(F.col(start), F.lit(BUCKET_BITS)), _shr(F.col(end), F.lit(BUCKET_BITS)))).alias("_bucket"),
        F.col(start).alias("_seg_start"),
        F.col(end).alias("_seg_end"),
        F.col(country).alias("_geo_country"),
        (F.col(prefix) if prefix else F.lit(None).cast("int")).alias("_geo_prefix_len"),
    )


#: Raise this when the code that derives the index changes, so that indexes stored by older code are not read.
INDEX_RULES = 2


class GeoIndex:
    """Country lookup of addresses against disjoint ranges, bucketed by /16.

    Built from a block list (longest prefix wins) or, with ``from_ranges``,
    from any table of disjoint ranges; ``lookup`` adds the country to any
    DataFrame with a 0..2^32-1 address column as a left join.
    """

    def __init__(self, cidr_lines: DataFrame | None, max_broadcast_rows: int = 2_000_000, index: DataFrame | None = None):
        self.cidr_lines = cidr_lines
        if index is None:
            # The index is written once to the shared work folder under a
            # fingerprint of the block list: every lookup (and every later job
            # over the same list) reads that small table instead of re-deriving
            # it, and its row count comes from file metadata.
            key = f"{INDEX_RULES}-{content_key(cidr_lines.select('line'))}"
            index = derived_table(cidr_lines.sparkSession, self._bucketed, "geo_index", key)
        self.bucketed = broadcast_if_small(index, max_broadcast_rows)

    @classmethod
    def from_ranges(cls, ranges: DataFrame, max_broadcast_rows: int = 2_000_000) -> "GeoIndex":
        """Index over ``range_start, range_end, country`` rows that do not overlap."""
        return cls(None, max_broadcast_rows, index=bucket_ranges(ranges))

    @property
    def blocks(self) -> DataFrame:
        return cidr_ranges(self.cidr_lines)

    @property
    def segments(self) -> DataFrame:
        return geo_segments(self.blocks)

    def _bucketed(self) -> DataFrame:
        return bucket_ranges(self.segments, "seg_start", "seg_end", "country", "prefix_len")

    def lookup(self, df: DataFrame, ip_col: str, country_col: str = "country", prefix_col: str | None = None) -> DataFrame:
        """Left join on the address: ``country_col`` is ``unknown`` on a miss or null address."""
        ip = F.col(ip_col)
        # Rows without an address get one of 64 negative buckets, which never
        # match: in a shuffle join they spread out instead of sharing one null key.
        spread_nulls = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_BUCKETS))
        bucket = F.coalesce(_shr(ip, F.lit(BUCKET_BITS)), spread_nulls)
        cond = (bucket == F.col("_bucket")) & ip.between(F.col("_seg_start"), F.col("_seg_end"))
        joined = df.join(self.bucketed, cond, "left")
        out = [F.col(c) for c in df.columns if c != country_col]
        out.append(F.coalesce(F.col("_geo_country"), F.lit(UNKNOWN)).alias(country_col))
        if prefix_col:
            out.append(F.col("_geo_prefix_len").alias(prefix_col))
        return joined.select(*out)
