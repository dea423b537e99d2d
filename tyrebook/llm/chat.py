"""Conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens decide where windows start, so a conversation
of any length is cut by many tasks at once, and always between turns.  Every
window begins with the system turn and the last few turns before it, which are
repeated as context only; the loss covers each assistant text in one window.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.llm.storage import stored
from tyrebook.llm.tokens import text_encoder
from tyrebook.operators.ordering import running_totals

#: What starts a turn, ends its role and ends its text.
START, MIDDLE, END = "<s>", "\n", "</s>"
#: Control strings of this and other common templates, which texts must not contain as such.
_CONTROL = re.compile(r"\\|(?<=<)(?=/?s>)|(?<=\[)(?=/?INST\])|(?<=<)(?=</?SYS>>|\|)")
_ESCAPED = re.compile(r"\\(.?)", re.DOTALL)
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)
WINDOW = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int32()),
                    ("loss", pa.list_(pa.list_(pa.int32())))])
DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """The text with a backslash inside every control string and before every backslash."""
    return _CONTROL.sub(lambda m: "\\" + m.group(), text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _role(role: str) -> str:
    """A role in one line."""
    return escape(role).replace("\n", "\\\x00")


def _plain_role(role: str) -> str:
    return unescape(role.replace("\\\x00", "\n"))


def _opening(role: str) -> str:
    return f"{START}{_role(role)}{MIDDLE}"


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, window, turns in zip(*(c.to_pylist() for c in batch.columns)):
            text, loss = "", []
            for turn in turns:
                text += _opening(turn["role"])
                own = escape(turn["text"])
                if turn["role"] == "assistant" and not turn["again"]:
                    loss.append([len(text), len(text) + len(own)])
                text += own + END
            rows.append({"conv_id": conv_id, "window": window, "text": text, "loss": loss,
                         "repeated": sum(t["again"] for t in turns)})
        yield pa.RecordBatch.from_pylist(rows, WINDOW)


def training_windows(conversations: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """``conv_id``, ``window`` (in order), ``text``, ``repeated`` (leading turns that are context only)
    and ``loss`` (character spans of the text that training learns from).

    A window holds at most ``budget`` tokens as written, with its marks and
    escapes, the system turn and up to
    ``history`` tokens of earlier turns included, unless one turn alone or the
    system turn takes more: turns are never cut.  Turns go in the order of
    ``turn`` (nulls first), then role and text; repeated rows are turns of
    their own.  Null roles and texts count as empty, and rows without a
    conv_id form one conversation.
    """
    @F.arrow_udf("long")
    def tokens(roles: pa.Array, texts: pa.Array) -> pa.Array:
        encoder = text_encoder(tokenizer_path)
        return pa.array([len(encoder.encode(_opening(role.as_py()) + escape(text.as_py()) + END)) // 4
                         for role, text in zip(roles, texts)], pa.int64())

    # Joins below need a value where the id is null; has_id tells such rows from a real 0.
    turns = conversations.select(F.col("conv_id").isNotNull().alias("has_id"), F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("conv_id"),
                                 F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
                                 F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = stored(turns.withColumn("tokens", tokens("role", "text")).withColumn("place", F.lit(1)), "turns")
    conv = ["has_id", "conv_id"]
    placed = stored(running_totals(counted, conv, ["turn", "role", "text"], F.floor(F.col("turn") / 256),
                                   ["tokens", "place"]).drop("place"), "placed-turns")
    system = (placed.where("place_run = 1 and role = 'system'")
              .select(*conv, F.col("tokens").alias("system_tokens"), F.col("text").alias("system_text")))
    room = F.greatest(F.lit(budget - history) - F.col("system_tokens"), F.lit(history), F.lit(1))
    before = F.col("tokens_run") - F.col("tokens") - F.when(F.col("place_run") > 1, F.col("system_tokens")).otherwise(0)
    first_system = (F.col("place_run") == 1) & (F.col("system_tokens") > 0)
    # A turn that crosses the end of its stretch of the token line gets a window of its own.
    crossing = ~first_system & (F.col("before") % F.col("room") + F.col("tokens") > F.col("room"))
    spans = (placed.join(system.drop("system_text"), conv, "left").fillna(0, ["system_tokens"])
             .withColumn("room", room).withColumn("before", before)
             .withColumn("window", 2 * F.floor(F.col("before") / F.col("room")) + crossing.cast("long")))
    turn = F.struct(F.col("place_run").alias("place"), "role", "text", F.lit(False).alias("again"))
    starts = spans.groupBy(*conv, "window").agg(F.min("before").alias("start"), F.min("place_run").alias("first"))
    last = 2 * F.floor((F.col("before") + history) / F.col("room")) + 1
    context = (spans.where(~first_system & (last > F.col("window")))
               .select(*conv, "before", turn.withField("again", F.lit(True)).alias("turn"),
                       F.explode(F.sequence(F.col("window") + 1, last)).alias("window"))
               .join(starts, [*conv, "window"]).where(F.col("start") - F.col("before") <= history))
    opening = starts.where("first > 1").join(system, conv).select(*conv, "window", F.struct(
        F.lit(0).cast(placed.schema["place_run"].dataType).alias("place"), F.lit("system").alias("role"),
        F.col("system_text").alias("text"), F.lit(True).alias("again")).alias("turn"))
    windows = (spans.select(*conv, "window", turn.alias("turn")).unionByName(context.select(*conv, "window", "turn"))
               .unionByName(opening).groupBy(*conv, "window").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    return (windows.select(F.when(F.col("has_id"), F.col("conv_id")).alias("conv_id"), "window", "turns")
            .mapInArrow(_formatted, "conv_id long, window long, text string, repeated int, loss array<array<int>>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window."""
    return [(_plain_role(role), unescape(own)) for role, own in _TURN.findall(text)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows sorted by conversation -> digests; only running hashes are held."""
    now, counts, turns, loss = None, [0, 0, 0], hashlib.sha256(), hashlib.sha256()

    def done() -> dict:
        return {"conv_id": now[0], "n_turns": counts[0], "turns_sha256": turns.hexdigest(), "loss_chars": counts[1],
                "loss_sha256": loss.hexdigest(), "formatted_chars": counts[2]}

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if now != (row["conv_id"],):
                if now:
                    rows.append(done())
                now, counts, turns, loss = (row["conv_id"],), [0, 0, 0], hashlib.sha256(), hashlib.sha256()
            for role, text in read_turns(row["text"])[row["repeated"]:]:
                turns.update(f"{role}\n{text}\n".encode())
                counts[0] += 1
            for start, stop in row["loss"]:
                learned = unescape(row["text"][start:stop])
                loss.update(learned.encode())
                counts[1] += len(learned)
            counts[2] += len(row["text"])
        yield pa.RecordBatch.from_pylist(rows, DIGEST)
    if now:
        yield pa.RecordBatch.from_pylist([done()], DIGEST)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, as read back from its windows: ``n_turns``, ``turns_sha256`` (role, newline, text
    and newline of every turn), ``loss_chars`` and ``loss_sha256`` of the learned texts, ``formatted_chars``."""
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
