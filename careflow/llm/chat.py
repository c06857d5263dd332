"""Bring conversations of any known layout into turns, and format them for training.

A fingerprint, the hash of a layout's nested field paths, selects the mapping that
turns records into turns. Tables that hold records of several layouts, as Spark
reads them from mixed JSON lines, get a fingerprint for each record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.llm.arrays import sums_before

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# What chat templates in common use take as control strings.
CONTROL = r"([<\[])(\\*)(\|(?:im_start|im_end|system|user|assistant|endoftext|eot_id)\|>|/?s>|/?INST\]|/?SYS>>)"
ESCAPED = CONTROL.replace(r"(\\*)", r"\\(\\*)")


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: in a list, in one field for each role, or one turn per row."""

    list_field: str | None = None
    role: str | None = None
    text: str | None = None
    fields: tuple[tuple[str, str], ...] = ()
    turn: str | None = None

    def paths(self) -> list[str]:
        if self.list_field:
            return [f"{self.list_field}[].{self.role}", f"{self.list_field}[].{self.text}"]
        return [field for _, field in self.fields] or [self.turn, self.role, self.text]


LAYOUTS = (
    Layout(turn="turn", role="role", text="text"),
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value"),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "question"), ("assistant", "answer"))),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def fingerprint(paths: Iterable[str]) -> str:
    """The hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """All nested leaf fields of a schema, such as ``messages[].role``."""
    found = []
    for field in schema.fields:
        kind, path = field.dataType, prefix + field.name
        while isinstance(kind, T.ArrayType):
            kind, path = kind.elementType, path + "[]"
        found += field_paths(kind, path + ".") if isinstance(kind, T.StructType) else [path]
    return found


def _turns(layout: Layout) -> Column:
    """The turns of one record as an array of ``turn``, ``role`` and ``text``."""
    def turn(number: Column, role: Column, text: Column) -> Column:
        return F.struct(number.cast("long").alias("turn"), role.cast("string").alias("role"), text.cast("string").alias("text"))

    if layout.turn:
        return F.array(turn(F.col(layout.turn), F.col(layout.role), F.col(layout.text)))
    if layout.list_field:
        return F.transform(layout.list_field, lambda x, i: turn(i, x[layout.role], x[layout.text]))
    return F.array(*[turn(F.lit(i), F.lit(role), F.col(field)) for i, (role, field) in enumerate(layout.fields)])


def _fitting(layouts: dict[str, Layout]) -> Column:
    """The fingerprint of the layout that fits a record best, or NULL if all fields of all layouts are empty.

    Layouts whose fields are all filled go first, of them those that hold a
    whole list or a single turn; then the one with the most filled fields.
    """
    def rank(key: str, layout: Layout) -> Column:
        paths = layout.paths()
        if layout.list_field:
            filled = F.when(F.size(layout.list_field) > 0, len(paths)).otherwise(0)
        else:
            filled = sum((F.col(p).isNotNull().cast("int") for p in paths), F.lit(0))
        whole = filled == len(paths)
        return F.when(filled > 0, F.struct(
            whole.alias("whole"), (whole & F.lit(not layout.fields)).alias("plain"), filled.alias("filled"),
            (filled - len(paths)).alias("missing"), F.lit(key).alias("key")))

    return F.array_max(F.array(*[rank(*x) for x in layouts.items()]))["key"]


def canonical_turns(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of all records: the id column, ``turn``, ``role``, ``text`` and ``layout``.

    A layout is possible if the table has all its fields; further fields are
    ignored. If one possible layout covers the others, all records follow it; else
    each record follows the one that fits its filled fields best. NULL texts are
    turns too. ``layout`` is the fingerprint of the layout; a record that fits none,
    or whose list of turns is empty, comes as one row with nothing but its id.
    """
    present = set(field_paths(records.drop(id_col).schema))
    layouts = {fingerprint(layout.paths()): layout for layout in LAYOUTS if set(layout.paths()) <= present}
    covered = {path for layout in layouts.values() for path in layout.paths()}
    whole = next((key for key, layout in layouts.items() if set(layout.paths()) == covered), None)
    if whole:
        listed = layouts[whole].list_field
        own = F.when(F.size(listed) > 0, F.lit(whole)) if listed else F.lit(whole)
    else:
        own = _fitting(layouts) if layouts else F.lit(None).cast("string")
    nothing = F.lit(None).cast("array<struct<turn:long,role:string,text:string>>")
    turns = F.coalesce(*[F.when(F.col("layout") == key, _turns(layout)) for key, layout in layouts.items()
                         if whole in (None, key)], nothing)
    role = F.coalesce(*[F.when(F.col("role") == old, new) for old, new in ROLES.items()], "role")
    return (
        records.select(id_col, own.alias("layout"), *sorted({p.split("[")[0] for p in covered}))
        .select(id_col, "layout", F.inline_outer(turns))
        .select(id_col, "turn", role.alias("role"), "text", "layout"))


def escape(text: Column) -> Column:
    """Put a backslash into every control string, also into those that have some already."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _escape_role(role: Column) -> Column:
    """Roles fill one line, so line ends are written as percent codes."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", learn_role: str = "assistant") -> DataFrame:
    """One text per conversation, and the places in it to learn from.

    Takes rows of ``turn``, ``role`` and ``text`` and returns the id column,
    ``formatted`` and ``loss_spans``: start and end, in code points, of each text of
    ``learn_role``. Control strings in texts are escaped, so only the template marks
    turns, and :func:`read_turns` gets every text back. NULL roles and texts are
    empty. Turns of equal number are ordered by role and text; repeated rows are
    turns of their own. Rows whose ``layout`` is NULL, if there is such a column, hold
    no turn and are left out.
    """
    if "layout" in turns.columns:
        turns = turns.where(F.col("layout").isNotNull())
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    pieces = turns.select(
        F.col(id_col), "turn", role.alias("role"), text.alias("text"),
        F.concat(F.lit(TURN_START), _escape_role(role), F.lit("\n")).alias("head"), escape(text).alias("body"))
    gathered = pieces.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "head", "body"))).alias("turns"))

    def learned(turns: Column) -> Column:
        lengths = F.transform(turns, lambda t: (
            F.char_length(t["head"]) + F.char_length(t["body"]) + len(TURN_END) + 1).cast("long"))
        places = F.zip_with(turns, sums_before(lengths), lambda t, before: F.struct(
            (before + F.char_length(t["head"])).cast("int").alias("start"),
            (before + F.char_length(t["head"]) + F.char_length(t["body"])).cast("int").alias("end"), t["role"].alias("role")))
        return F.transform(F.filter(places, lambda x: x["role"] == learn_role), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))

    return gathered.select(
        id_col,
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END + "\n"))), "").alias("formatted"),
        learned(F.col("turns")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    marked = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda x: F.startswith(x, F.lit(TURN_START)))

    def turn(x: Column) -> Column:
        line = F.substring_index(x, "\n", 1)
        return F.struct(
            _unescape_role(F.substring(line, len(TURN_START) + 1, 2**31 - 1)).alias("role"),
            unescape(F.substring(x, F.char_length(line) + 2, F.lit(2**31 - 1))).alias("text"))

    return F.transform(marked, turn)


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts to learn from, without escapes."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
