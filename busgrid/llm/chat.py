"""Chat training text from event logs.

Chat systems log what happens to a conversation: a message starts, text streams in,
someone edits it, a reply is generated again. `messages` folds such a log into the final
messages; `render` writes them in a template that marks turns, and `parse` reads them back.

The template is `<|im_start|>role`, a line feed, the text and `<|im_end|>` with a line
feed. Only the template has `<|`: in texts it is written `<\\|`, and a backslash is
doubled, so nothing in a text can pass for a mark and every text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Steps in which control strings are escaped; restored in the opposite order.
ESCAPES = (("\\", "\\\\"), ("<|", "<\\|"))
#: A role stands on a line of its own, so line feeds are escaped too.
ROLE_ESCAPES = (*ESCAPES, ("\n", "<\\n|"))


def _escape(text: Column, steps: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, safe in steps:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def _restore(text: Column, steps: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, safe in reversed(steps):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def messages(events: DataFrame) -> DataFrame:
    """conv_id, message, role and text: the final messages of a log (conv_id, seq, message, kind, role, text).

    Events apply by seq. `start` names the role, `delta` adds its text, `edit` replaces
    the text by its own, and `regenerate` drops what was written. Null texts add nothing;
    a null role, and a message without a start, give an empty role. Events delivered twice
    count once. Further columns are ignored, and an empty log gives no messages. A group
    holds the events of one message, however long its conversation is.
    """
    log = F.array_distinct(F.array_sort(F.collect_list(F.struct("seq", "kind", "text", "role"))))
    # what counts begins at the last event that sets the text anew
    reset = F.size("log") - F.array_position(F.reverse(F.transform("log", lambda e: e["kind"].isin("edit", "regenerate"))), True) + 1
    since = F.when(reset > F.size("log"), F.col("log")).otherwise(F.slice("log", reset, F.size("log")))
    texts = F.transform(F.filter(since, lambda e: e["kind"].isin("edit", "delta")), lambda e: F.coalesce(e["text"], F.lit("")))
    roles = F.filter("log", lambda e: (e["kind"] == "start") & e["role"].isNotNull())
    return (events.groupBy("conv_id", "message").agg(log.alias("log"))
            .select("conv_id", "message", F.coalesce(F.try_element_at(roles, F.lit(-1))["role"], F.lit("")).alias("role"), F.array_join(texts, "").alias("text")))


def render(turns: DataFrame) -> DataFrame:
    """conv_id and parts, one row for each conversation of turns (conv_id, message, role, text).

    parts holds text and loss; the formatted conversation is the texts of its parts in a
    row, and a model learns to write just those with loss: what assistants said. Turns are
    sorted by message, and by role and text where that repeats. Null roles and texts are
    empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    part = lambda t, loss: F.struct(t.alias("text"), loss.alias("loss"))
    turn = F.struct("message", role.alias("role"), text.alias("text"))
    parts = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(START), _escape(t["role"], ROLE_ESCAPES), F.lit("\n")), F.lit(False)),
        part(_escape(t["text"]), t["role"] == "assistant"),
        part(F.lit(END), F.lit(False)))))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select("conv_id", parts.alias("parts"))


def parse(rendered: DataFrame) -> DataFrame:
    """conv_id, formatted, turns (role and text) and loss_text, read back from rendered conversations."""
    def turn(t: Column) -> Column:
        head = F.substring_index(t, "\n", 1)
        body = F.substr(t, F.length(head) + 2, F.length(t) - F.length(head) - 1 - len(END))
        return F.struct(_restore(head, ROLE_ESCAPES).alias("role"), _restore(body).alias("text"))

    whole = rendered.select("conv_id", "parts", F.array_join("parts.text", "").alias("formatted"))
    found = F.split("formatted", r"<\|im_start\|>")
    learned = F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: _restore(p["text"]))
    return whole.select("conv_id", "formatted", F.transform(F.slice(found, 2, F.size(found)), turn).alias("turns"), F.array_join(learned, "").alias("loss_text"))


def digests(parsed: DataFrame) -> DataFrame:
    """Counts and checksums of parsed conversations, to compare them with their source.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars and loss_sha256 (what carries loss), formatted_chars; lengths in code points.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                         F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                         F.length("formatted").cast("long").alias("formatted_chars"))
