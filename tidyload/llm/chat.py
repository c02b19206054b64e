"""Chat records of different layouts as one training text with a loss mask.

Each known layout is a list of nested field paths and an expression that gives the turns.
The hash of a table's field paths (or of each JSON record's) selects the layout, so a new
source needs one more entry and no code. The training text marks turns with control
strings; the same strings inside texts are escaped, so the text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

OPEN, CLOSE = "<turn>", "</turn>"


@dataclass(frozen=True)
class Layout:
    """``record`` is the record's schema, ``turns`` SQL for an array of (role, text) from
    the record ``{r}``; ``by_turn`` marks tables with one row per turn."""

    record: str
    turns: str
    by_turn: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.record)


LAYOUTS = (
    Layout("conv_id long, turn long, role string, text string", "{r}.turns", by_turn=True),
    Layout("conv_id long, messages array<struct<role: string, content: string>>",
           "transform({r}.messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout("conv_id long, conversations array<struct<`from`: string, value: string>>",
           "transform({r}.conversations, m -> named_struct('role', m.`from`, 'text', m.value))"),
    Layout("conv_id long, prompt string, response string",
           "array(named_struct('role', 'user', 'text', {r}.prompt), named_struct('role', 'assistant', 'text', {r}.response))"),
    Layout("conv_id long, instruction string, input string, output string",
           "array(named_struct('role', 'user', 'text', concat_ws('\\n', {r}.instruction, nullif({r}.input, ''))), "
           "named_struct('role', 'assistant', 'text', {r}.output))"),
)


def field_paths(kind: DataType, at: str = "") -> list[str]:
    """The paths of all leaf fields, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    return field_paths(kind.elementType, f"{at}[]") if isinstance(kind, ArrayType) else [at]


def fingerprint(schema: StructType) -> str:
    return sha256("\n".join(sorted(field_paths(schema))).encode()).hexdigest()


def canonical_turns(table: DataFrame) -> DataFrame:
    """conv_id and turns, an array of (role, text), from a table in any known layout.

    Columns that the layout lacks are ignored. In tables with a row per turn, turns come in
    the order of turn, then role and text where turns tie; null turns come first. Null
    roles and texts become empty. An unknown layout raises ValueError.
    """
    for layout in LAYOUTS:
        names = layout.schema.names
        if set(names) <= set(table.columns) and fingerprint(table.select(*names).schema) == fingerprint(layout.schema):
            break
    else:
        raise ValueError(f"no chat layout has the fields {sorted(field_paths(table.schema))}")
    if layout.by_turn:
        names = ["conv_id", "turns"]
        table = table.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    records = table.select("conv_id", F.struct(*names).alias("r"))
    return records.select("conv_id", _filled(F.expr(layout.turns.format(r="r"))).alias("turns"))


def canonical_records(records: DataFrame) -> DataFrame:
    """conv_id and turns of JSON texts in the column ``record``, whose layouts may differ
    from row to row. Records of no known layout, or not JSON, have null turns."""
    inner = "json_object_keys(get_json_object(record, concat('$.', k, '[0]')))"
    paths = F.expr(
        "flatten(transform(json_object_keys(record), k -> "
        f"coalesce(transform({inner}, n -> concat(k, '[].', n)), array(k))))"
    )
    found = records.select("record", F.sha2(F.array_join(F.array_sort(paths), "\n"), 256).alias("layout"))
    known = {f"r{i}": layout for i, layout in enumerate(LAYOUTS) if not layout.by_turn}
    parsed = found.select("layout", *[
        F.from_json(F.when(F.col("layout") == fingerprint(x.schema), F.col("record")), x.schema).alias(r) for r, x in known.items()
    ])
    turns = F.coalesce(*[F.when(F.col(r).isNotNull(), F.expr(x.turns.format(r=r))) for r, x in known.items()])
    return parsed.select(F.coalesce(*[F.col(r)["conv_id"] for r in known]).alias("conv_id"), _filled(turns).alias("turns"))


def _filled(turns: Column) -> Column:
    empty = F.lit("")
    return F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], empty).alias("role"), F.coalesce(t["text"], empty).alias("text")))


def escape(text: Column) -> Column:
    r"""``\`` as ``\b`` and ``<`` as ``\l``: no control string is left."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\\n"), F.lit("\n")), F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def format_chats(chats: DataFrame) -> DataFrame:
    """conv_id, formatted and mask from canonical turns.

    ``formatted`` is ``<turn>role, line break, text</turn>`` for each turn. ``mask`` covers
    it with runs (length, loss) in code points; loss is true for assistants' texts alone.
    """
    role = lambda t: F.replace(escape(t["role"]), F.lit("\n"), F.lit("\\n"))
    parts = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), role(t), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")),
    )))
    cut = chats.select("conv_id", parts.alias("parts"))
    return cut.select(
        "conv_id", F.array_join(F.col("parts")["text"], "").alias("formatted"),
        F.transform("parts", lambda p: F.struct(F.length(p["text"]).alias("length"), p["loss"].alias("loss"))).alias("mask"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """conv_id, turns (role, text) and loss_text as the formatted text and mask hold them."""
    bodies = F.filter(F.split("formatted", CLOSE), lambda p: p != "")
    turns = F.transform(bodies, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text"),
    ))
    walked = F.aggregate(
        "mask", F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts")),
        lambda s, m: F.struct(
            (s["at"] + m["length"]).alias("at"),
            F.when(m["loss"], F.array_append(s["texts"], F.substr(F.col("formatted"), s["at"], m["length"]))).otherwise(s["texts"]).alias("texts"),
        ),
    )
    return formatted.select("conv_id", "formatted", turns.alias("turns"), unescape(F.array_join(walked["texts"], "")).alias("loss_text"))


def chat_digests(table: DataFrame) -> DataFrame:
    """Format a chat table and describe what can be read back from the result: conv_id,
    n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars."""
    back = read_back(format_chats(canonical_turns(table)))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
