"""Convert prompt, instruction and message records of any known layout into canonical turns.

Each record is a JSON string. Its schema fingerprint is the hash of its sorted field paths, such as
``messages[].role``, so it is independent of values and field order. Each distinct fingerprint is
matched against the declared layouts once, and determines the mapping for its records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.expressions import evaluate_once
from tablewright.operators.joins import join
from tablewright.operators.ordering import number_rows
from tablewright.sources import sizing

MAX_TURNS = 1_024

_OBJECT_TYPE = "map<string, variant>"
_ARRAY_TYPE = "array<variant>"


@dataclass(frozen=True)
class Turn:
    """Maps top-level or nested fields to one turn, joining their values with blank lines.

    No turn is produced if all the fields are missing.
    """

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        """Extract this turn from a record as a single-element array, or null if it is missing."""
        values = F.array_compact(
            F.array(*(_get_variant_field(record, path) for path in self.paths))
        )
        turn = _build_turn_struct(
            F.lit(self.role), F.array_join(F.array_remove(values, ""), "\n\n")
        )
        return F.when(F.size(values) > 0, F.array(turn))


@dataclass(frozen=True)
class TurnList:
    """Maps each list element to a turn. Its text is a string or a list of parts with ``text``."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from the record's message list."""

        def parse_message(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            role_cases = (
                F.when(role == old, new) for old, new in self.role_names.items()
            )
            parts = F.transform(
                _get_variant_field(message, self.text, _ARRAY_TYPE),
                lambda part: _get_variant_field(part, "text"),
            )
            text = F.coalesce(
                F.array_join(parts, ""), _get_variant_field(message, self.text)
            )
            return _build_turn_struct(F.coalesce(*role_cases, role), text)

        return F.transform(
            _get_variant_field(record, self.path, _ARRAY_TYPE), parse_message
        )


@dataclass(frozen=True)
class Layout:
    """Matches records with all ``required`` field paths. ``parts`` defines their turns in order."""

    name: str
    required: tuple[str, ...]
    parts: tuple[Turn | TurnList, ...]

    def turns(self, record: Column) -> Column:
        """Extract the canonical turns from a record in this layout."""
        return F.flatten(
            F.array_compact(F.array(*(part.turns(record) for part in self.parts)))
        )


_SYSTEM_TURN = Turn("system", ("system", "system_prompt"))


def _build_single_turn_layout(
    prompt_path: str, answer_path: str, *context_paths: str
) -> Layout:
    parts = (
        _SYSTEM_TURN,
        Turn("user", (prompt_path, *context_paths)),
        Turn("assistant", (answer_path,)),
    )
    return Layout(f"{prompt_path}_{answer_path}", (prompt_path, answer_path), parts)


def _build_multi_turn_layout(turns: TurnList) -> Layout:
    required = f"{turns.path}[].{turns.role}", f"{turns.path}[].{turns.text}"
    return Layout(turns.path, required, (_SYSTEM_TURN, turns))


LAYOUTS = (
    _build_multi_turn_layout(TurnList("messages", "role", "content")),
    _build_multi_turn_layout(
        TurnList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        )
    ),
    _build_multi_turn_layout(
        TurnList("contents", "role", "parts", {"model": "assistant"})
    ),
    _build_multi_turn_layout(TurnList("turns", "role", "text")),
    _build_single_turn_layout("instruction", "output", "input"),
    _build_single_turn_layout("instruction", "response", "context"),
    _build_single_turn_layout("prompt", "completion"),
    _build_single_turn_layout("prompt", "response"),
    _build_single_turn_layout("question", "answer"),
)


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    key: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Convert each ``(*key, record)`` row to ``(*key, fingerprint, layout, turns)``.

    ``turns`` is an array of ``(role, text)``, with null roles and texts replaced by empty strings.
    The first matching layout is used. Null, malformed and unmatched records are kept, with null
    ``layout`` and ``turns``. Rows are converted independently regardless of id, other columns are
    ignored, and empty input produces an empty result.
    """
    catalog_df = sizing.materialize(
        build_schema_catalog(records, layouts).select("fingerprint", "layout")
    )
    joined_df = join(
        _with_schema_fingerprint(records, layouts, key),
        catalog_df,
        "fingerprint",
        "left",
    )
    layout_name = F.col("layout")
    value = F.col("value")
    mappings = (
        F.when(layout_name == layout.name, layout.turns(value)) for layout in layouts
    )
    return joined_df.select(
        *key, "fingerprint", "layout", F.coalesce(*mappings).alias("turns")
    )


def build_schema_catalog(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``(fingerprint, paths, n_records, layout)`` for each distinct record schema.

    ``layout`` is null if no declared layout matches.
    """
    by_schema = _with_schema_fingerprint(records, layouts).groupBy(
        "fingerprint", "paths"
    )
    layout_cases = (
        F.when(
            F.size(F.array_except(F.lit(list(layout.required)), "paths")) == 0,
            layout.name,
        )
        for layout in layouts
    )
    return by_schema.agg(F.count("*").alias("n_records")).withColumn(
        "layout", F.coalesce(*layout_cases)
    )


def aggregate_turns(df: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Aggregate per-turn ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, turns)``.

    A conversation of up to ``max_turns`` turns becomes one row with a null ``part``. Longer ones go
    through a distributed sort and are split into rows of at most ``max_turns`` turns. Their
    ``part`` numbers are increasing and unique across the result, but not consecutive.

    Turns are ordered by number (nulls first), then by role and text. Duplicate rows are kept, null
    roles and texts become empty strings, and rows with a null id form one conversation.
    """
    # Wrap the id in a struct to make the join key null-safe.
    numbered_turn = F.struct(
        "turn", _build_turn_struct(F.col("role"), F.col("text")).alias("said")
    )
    keyed_df = df.select(
        F.struct("conv_id").alias("id"), numbered_turn.alias("numbered")
    )
    turns = F.sort_array(F.collect_list("numbered"))["said"].alias("turns")

    def aggregate_unsplit(short_chats_df: DataFrame) -> DataFrame:
        return (
            short_chats_df.groupBy("id")
            .agg(turns)
            .selectExpr("id.*", "bigint(NULL) AS part", "turns")
        )

    long_chats_df = sizing.materialize(
        keyed_df.groupBy("id").count().filter(F.col("count") > max_turns)
    )
    if long_chats_df.isEmpty():
        return aggregate_unsplit(keyed_df)
    joined_df = join(keyed_df, long_chats_df, "id", "left")
    numbered_df = number_rows(
        joined_df.filter("count IS NOT NULL"), ["id", "numbered"], "place", start=0
    )
    by_part = numbered_df.groupBy("id", F.expr(f"place DIV {max_turns:d}"))
    parts_df = by_part.agg(F.min("place").alias("part"), turns).select(
        "id.*", "part", "turns"
    )
    return aggregate_unsplit(joined_df.filter("count IS NULL")).union(parts_df)


def _with_schema_fingerprint(
    records: DataFrame, layouts: Sequence[Layout], key: Sequence[str] = ()
) -> DataFrame:
    depth = 2 + max(path.count(".") for layout in layouts for path in layout.required)
    parsed_df = records.select(
        *key, evaluate_once(F.try_parse_json("record")).alias("value")
    )
    paths = F.sort_array(_extract_field_paths(F.col("value"), F.lit(""), depth))
    paths_df = parsed_df.select("*", evaluate_once(paths).alias("paths"))
    return paths_df.withColumn("fingerprint", F.xxhash64("paths"))


def _extract_field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return the distinct field paths up to ``depth`` levels, or an empty array for non-objects."""

    def extract_entry_paths(entry: Column) -> Column:
        path = F.concat(prefix, entry["key"])
        child = entry["value"]
        if depth == 1:
            return F.array(path)
        array_paths = F.transform(
            child.try_cast(_ARRAY_TYPE),
            lambda item: _extract_field_paths(
                item, F.concat(path, F.lit("[].")), depth - 1
            ),
        )
        object_paths = _extract_field_paths(
            child, F.concat(path, F.lit(".")), depth - 1
        )
        return F.concat(F.array(path), F.coalesce(F.flatten(array_paths), object_paths))

    paths = F.flatten(
        F.transform(F.map_entries(value.try_cast(_OBJECT_TYPE)), extract_entry_paths)
    )
    return F.coalesce(F.array_distinct(paths), F.array().cast("array<string>"))


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _build_turn_struct(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )
