"""Chat records of many layouts as formatted training text with a loss mask.

A record's layout is recognised by a fingerprint: the hash of those of its
nested field paths that the layout uses. Of all layouts that fit, the one with
the most paths is a declarative mapping to canonical turns, so a new layout is
one more entry in ``LAYOUTS`` and other fields in a record don't matter. All steps are Spark SQL
functions over VARIANT values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Messages:
    """A list of objects, one per turn, perhaps after a field with the system's text."""

    turns: str
    role: str
    text: str
    system: str | None = None

    def paths(self) -> list[str]:
        return [self.turns, f"{self.turns}.{self.role}", f"{self.turns}.{self.text}", *([self.system] if self.system else [])]

    def read(self, record: Column) -> Column:
        listed = F.try_variant_get(record, f"$.{self.turns}", "array<variant>")
        text = lambda turn, name: F.try_variant_get(turn, f"$.{name}", "string")
        turns = F.transform(listed, lambda t: F.struct(text(t, self.role).alias("role"), text(t, self.text).alias("text")))
        return F.concat(Fields((("system", self.system),)).read(record), turns) if self.system else turns


@dataclass(frozen=True)
class Fields:
    """One field per turn, as (role, field) pairs. Fields of the same role that
    follow each other are one turn; null fields are no turn."""

    turns: tuple[tuple[str, str], ...]

    def paths(self) -> list[str]:
        return [field for _, field in self.turns]

    def read(self, record: Column) -> Column:
        roles = list(dict.fromkeys(role for role, _ in self.turns))
        parts = {r: [F.try_variant_get(record, f"$.{f}", "string") for role, f in self.turns if role == r] for r in roles}
        turn = lambda r: F.when(F.coalesce(*parts[r]).isNotNull(), F.struct(F.lit(r).alias("role"), F.concat_ws("\n", *parts[r]).alias("text")))
        return F.array_compact(F.array(*map(turn, roles)))


PLAIN: tuple[Messages | Fields, ...] = (
    Messages("messages", "role", "content"),
    Messages("messages", "role", "text"),
    Messages("conversations", "from", "value"),
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("user", "question"), ("assistant", "answer"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)
#: Each layout also has a form with a field ``system``.
LAYOUTS = (*PLAIN, *(replace(x, system="system") if isinstance(x, Messages) else Fields((("system", "system"), *x.turns)) for x in PLAIN))
#: Names of roles in other layouts, and what they are here.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates use for control. A text that has one gets a
#: backslash after its first character; any backslashes there already stay.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", r"$1$2$3")


def fingerprint(paths: Column) -> Column:
    """A hash of a set of field paths."""
    return F.xxhash64(F.concat_ws("\n", F.array_sort(F.array_distinct(paths))))


def field_paths(record: Column) -> Column:
    """Dotted paths of a VARIANT's fields and of the fields of objects in them,
    also in lists. The paths of a value that isn't an object are empty."""
    fields = lambda value: F.coalesce(F.map_entries(F.try_variant_get(value, "$", "map<string, variant>")), F.array().cast("array<struct<key: string, value: variant>>"))
    listed = lambda value: F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))
    inner = lambda field: F.transform(F.flatten(F.transform(listed(field["value"]), fields)), lambda f: F.concat(field["key"], F.lit("."), f["key"]))
    return F.flatten(F.transform(fields(record), lambda f: F.concat(F.array(f["key"]), inner(f))))


def canonical_turns(record: Column, layouts: Sequence[Messages | Fields] = LAYOUTS) -> Column:
    """The turns of a VARIANT record by the fullest layout that fits, the first of equals; null if none does."""
    known = F.array(*(F.lit(p) for p in sorted({p for layout in layouts for p in layout.paths()})))

    def read(own: Column) -> Column:
        turns = F.lit(None).cast(TURN)
        for layout in sorted(reversed(layouts), key=lambda x: len(x.paths())):
            paths = F.array(*map(F.lit, layout.paths()))
            turns = F.when(fingerprint(F.array_intersect(own, paths)) == fingerprint(paths), layout.read(record)).otherwise(turns)
        return turns

    # The paths are found once for all layouts.
    turns = F.transform(F.array(F.array_intersect(field_paths(record), known)), read)[0]
    roles = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    rename = lambda t: F.struct(F.coalesce(roles[t["role"]], t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    return F.transform(turns, rename)


def format_records(records: DataFrame, record: str = "record", layouts: Sequence[Messages | Fields] = LAYOUTS) -> DataFrame:
    """Add ``formatted`` and ``loss`` to rows with a VARIANT column.

    ``loss`` lists the spans to train on as (start, size) in characters of
    ``formatted``: the text of every assistant turn. Null roles and texts are
    empty. Both columns are null if the layout isn't known.
    """
    heads = lambda t: F.concat(F.lit(BEGIN), F.url_encode(t["role"]), F.lit("\n"))
    parts = F.transform(canonical_turns(F.col(record), layouts), lambda t: F.struct(heads(t).alias("head"), escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))
    tail = f"{END}\n"

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["head"])
        span = F.struct(start.alias("start"), F.length(part["text"]).alias("size"))
        spans = F.when(part["learn"], F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + F.length(part["text"]) + len(tail)).alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, size: int>>").alias("spans"))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(tail))), "")
    rest = [c for c in records.columns if c.lower() not in ("formatted", "loss")]
    staged = records.select(*rest, parts.alias("parts"))
    return staged.select(*rest, text.alias("formatted"), F.aggregate("parts", begin, add)["spans"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted text."""
    marked = F.filter(F.split(formatted, rf"\Q{END}\E\n"), lambda part: part != "")
    body = lambda part: F.substr(part, F.lit(len(BEGIN) + 1))
    end = lambda part: F.instr(body(part), "\n")
    return F.transform(marked, lambda p: F.struct(F.url_decode(F.substr(body(p), F.lit(1), end(p) - 1)).alias("role"), unescaped(F.substr(body(p), end(p) + 1)).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    part = lambda span: unescaped(F.substr(formatted, span["start"] + 1, span["size"]))
    return F.array_join(F.transform(loss, part), "")


def conversation_records(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``record`` from a table with one row per turn.

    Turns follow ``turn``; rows that share one follow role, then text. All
    rows stay, repeated ones too. A conversation is one training example, so
    its turns are gathered into one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("messages")).select("conv_id", F.to_variant_object(F.struct("messages")).alias("record"))


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Format a table of turns and describe what can be read back from it."""
    formatted = format_records(conversation_records(conversations)).select("conv_id", "formatted", "loss")
    read = formatted.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
