"""Range co-partition both sides of a join so that one shuffle serves the join and the sort.

``repartitionByRange`` cannot do this: it samples separate bounds for each table, so the join would
shuffle them again. Hot keys are spread across partitions while preserving the sort order:

- The side with the secondary sort column, ``then``, is "divided": a bound may fall between rows
  with the same key. The other side is "copied": its rows are replicated to all ranges of their key.
- A sort value is *skewed* if it has more rows than fit in one range. Its bound is assigned several
  ranges, and its rows are salted across them.
- For a key that is skewed on the copied side, the roles are ``swapped``: each distinct ``then`` of
  the matching divided rows becomes a bound. The skewed rows are salted across the ranges of each
  bound, and the matching divided rows are replicated to those ranges.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructType

from tablewright.functions.literals import quote
from tablewright.operators.ordering import KeyOrder, number_rows

# When enabled, Spark reshuffles the range partitions by the join key, which loses their order.
_SHUFFLE_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForDistribution"


@dataclass(frozen=True)
class Ranges:
    """A partitioning of ``order`` into ``count`` ranges; ``flooded`` names the skewed sides.

    ``bounds`` has one row holding the sorted array of bounds. Each bound has a ``key`` and a
    ``then``, and covers ``width`` ranges ending at index ``last``. Its key covers ``span`` ranges.
    """

    order: KeyOrder
    count: int
    bounds: DataFrame
    then_type: DataType
    flooded: set[str]

    def side_of(self, df: DataFrame) -> str:
        """Return "divided" if ``df`` has the secondary sort column, otherwise "copied"."""
        return "divided" if self.order.then in df.columns else "copied"

    def deal(self, df: DataFrame, salt: str, replica_count_col: str) -> DataFrame:
        """Repartition rows by ``_range``, replicating as needed and adding each replica count."""
        key = quote(self.order.key)
        salted_range = f"_bound.last - int(pmod({salt}, _bound.width))"
        if self.side_of(df) == "divided":
            secondary_key = quote(self.order.then)
            start = "_bound.last - _bound.width + 1"
            replica_ranges = f"if(_bound.swapped, sequence({start}, _bound.last), NULL)"
        else:
            secondary_key = "NULL"
            start = "_bound.last - _bound.span + 1"
            one_per_bound = f"sequence({salted_range}, {start}, -_bound.width)"
            replica_ranges = (
                f"if(_bound.swapped, {one_per_bound}, sequence({start}, _bound.last))"
            )
        is_skewed = f"_bound.width > 1 AND _bound.key <=> {key} AND _bound.then <=> {secondary_key}"
        # Replicate a row to the ranges its join matches require, or else assign it a single range.
        target_ranges = F.coalesce(
            F.expr(f"if(_bound.key = {key}, {replica_ranges}, NULL)"),
            F.expr(f"array(if({is_skewed}, {salted_range}, coalesce(_bound.last, 0)))"),
        )
        return (
            self._with_bound(df)
            .withColumn("_ranges", target_ranges)
            .withColumns(
                {replica_count_col: F.size("_ranges"), "_range": F.explode("_ranges")}
            )
            .drop("_bound", "_ranges")
            .repartitionById(self.count, "_range")
        )

    def _with_bound(self, df: DataFrame) -> DataFrame:
        """Add ``_bound``, the last bound at or before each row (null if none), by binary search.

        Rows on the copied side sort after every bound of their key. Each step is one comparison,
        which keeps the generated code small enough to compile for any number of ranges.
        """
        key = F.col(quote(self.order.key))
        if self.side_of(df) == "divided":
            sort_key = _sort_key(
                self.order, key, F.lit(False), F.col(quote(self.order.then))
            )
        else:
            sort_key = _sort_key(
                self.order, key, key.isNotNull(), F.lit(None).cast(self.then_type)
            )
        bound_sort_keys = self.bounds.select("bounds.position").scalar()
        df = df.withColumns({"_position": sort_key, "_at": F.lit(-1)})
        for bit in reversed(range((self.count - 1).bit_length())):
            probe_index = F.col("_at") + 2**bit
            should_advance = F.get(bound_sort_keys, probe_index) <= F.col("_position")
            df = df.withColumn(
                "_at", F.when(should_advance, probe_index).otherwise(F.col("_at"))
            )
        return df.withColumn("_bound", F.get(self.bounds.scalar(), "_at")).drop(
            "_position", "_at"
        )


def can_copartition(left: DataFrame, right: DataFrame, order: KeyOrder) -> bool:
    """Check whether both sides can be range co-partitioned.

    The join keys must have the same type, which must be integral for a descending order, and Spark
    must not be configured to reshuffle by the join key.
    """
    key_type = left.schema[order.key].dataType
    return (
        key_type == right.schema[order.key].dataType
        and (not order.descending or isinstance(key_type, IntegralType))
        and left.sparkSession.conf.get(_SHUFFLE_BY_ALL_KEYS).lower() != "true"
    )


def compute_ranges(
    sample: DataFrame, divided_keys: DataFrame, order: KeyOrder, rows_per_range: int
) -> Ranges | None:
    """Compute ranges of ``rows_per_range`` sampled rows, or return ``None`` if one range suffices.

    ``sample`` has the columns ``side``, ``key`` and ``then``. ``divided_keys`` has the ``key`` and
    ``then`` of the entire divided side, and is read only if the copied side is skewed.
    """
    sort_key = _sort_key(order, F.col("key"), F.lit(False), F.col("then"))
    bounds = (
        number_rows(sample, [sort_key], "place", start=0)
        .filter(f"place > 0 AND place % {rows_per_range} = 0")
        .groupBy("key", "then")
        .agg(F.expr("int(count(*)) AS width"), F.expr("false AS swapped"))
    )
    skewed_values = (
        sample.groupBy("side", "key", "then")
        .agg(F.expr(f"int(ceil(count(*) / {rows_per_range})) AS width"))
        .filter("width > 1")
    )
    skewed_sides = {row.side for row in skewed_values.select("side").collect()}
    if "copied" in skewed_sides:
        hot_keys = skewed_values.filter("side = 'copied' AND key IS NOT NULL").select(
            "key", "width"
        )
        matches = divided_keys.join(F.broadcast(hot_keys), "key", "semi").distinct()
        swapped_bounds = hot_keys.join(matches, "key", "left").withColumn(
            "swapped", F.lit(True)
        )
        bounds = bounds.join(hot_keys, "key", "anti").unionByName(swapped_bounds)

    # A key also spans the range before its first bound, unless none of its rows can sort earlier.
    key_window = "OVER (PARTITION BY key)"
    span = f"int(sum(width) {key_window}) + if(any(swapped OR then IS NULL) {key_window}, 0, 1)"
    bounds = bounds.withColumns({"position": sort_key, "span": F.expr(span)})
    table = bounds.orderBy("position").toArrow()
    if not table.num_rows:
        return None
    table = table.append_column("last", pc.cumulative_sum(table["width"]))
    nested = pa.ListArray.from_arrays(
        [0, table.num_rows], table.to_struct_array().combine_chunks()
    )
    schema = StructType().add(
        "bounds", ArrayType(bounds.withColumn("last", F.lit(0)).schema)
    )
    bounds_array_df = sample.sparkSession.createDataFrame(
        pa.table({"bounds": nested}), schema
    )
    num_ranges = table["last"][-1].as_py() + 1
    return Ranges(
        order, num_ranges, bounds_array_df, sample.schema["then"].dataType, skewed_sides
    )


def _sort_key(
    order: KeyOrder, key: Column, is_key_end: Column, secondary_key: Column
) -> Column:
    """Build a struct whose ascending order matches ``order``.

    Descending keys use ``~key`` because ``-key`` can overflow.
    """
    key_parts = [key.isNull(), F.bitwise_not(key)] if order.descending else [key]
    return F.struct(
        *(
            part.alias(f"part{i}")
            for i, part in enumerate([*key_parts, is_key_end, secondary_key])
        )
    )
