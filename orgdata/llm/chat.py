r"""Chat formatting by prefix-target expansion, with built-in functions only.

Every assistant turn becomes one example: all turns up to and including it, with the loss on that
reply alone. A turn is written as ``<turn>ROLE<says>TEXT</turn>`` and a line feed. Where a role or
text has one of these three markers, it gets a backslash after the ``<``, as in ``<\/turn>``, and
one more if it had some there already. So no text can forge a turn, and all else stays as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from orgdata.llm.frames import empty_if_null, get_shuffle_partitions

_OPEN = "<turn>"
_SAYS = "<says>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|says|/turn)>)"

_EXAMPLES_PER_CHUNK = 16


def escape(text: Column | str) -> Column:
    return regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column | str) -> Column:
    return regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def expand_conversations(
    turns: DataFrame, *, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Examples from (``conv_id``, ``turn``, ``role``, ``text``) rows; other columns are ignored.

    An example has ``conv_id``, its ``n_turns``, its ``text``, the half-open range of code points
    from ``loss_start`` to ``loss_end``, and ``is_last`` if it holds the whole conversation. With
    ``keep_unanswered``, a conversation that does not end in a reply also gives such an example,
    with an empty range.

    Turns go by ``turn``, nulls last, then by role and text; a repeated row is a repeated turn. Null
    roles and texts are empty, and rows with a null ``conv_id`` are one conversation. Nothing is
    cut, so a conversation must fit in one value, as its last example does.
    """
    opening = concat(lit(_OPEN), escape(empty_if_null("role")), lit(_SAYS))
    written = turns.select(
        "conv_id", "turn", "role", escape(empty_if_null("text")).alias("said")
    )

    in_order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "said"
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(length(opening) + length("said") + len(_CLOSE)).over(so_far)
    is_reply = col("role").eqNullSafe(trained_role)
    is_last = lead("said").over(in_order).isNull()
    target = struct(
        "end",
        row_number().over(in_order).cast("long").alias("n_turns"),
        when(is_reply, length("said")).otherwise(0).alias("loss_chars"),
        is_last.alias("is_last"),
    )
    placed = written.withColumn("end", end).select(
        "conv_id",
        struct("end", concat(opening, "said", lit(_CLOSE)).alias("text")).alias(
            "written"
        ),
        when(is_reply | (is_last & lit(keep_unanswered)), target).alias("target"),
    )
    conversations = placed.groupBy("conv_id").agg(
        array_join(sort_array(collect_list("written"))["text"], "").alias("text"),
        sort_array(collect_list("target")).alias("targets"),
    )
    loss_end = col("end") - len(_CLOSE)
    return _explode_targets(conversations).select(
        "conv_id",
        "n_turns",
        left("text", col("end").cast("int")).alias("text"),
        (loss_end - col("loss_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_last",
    )


def parse_turns(text: Column | str) -> Column:
    """The (``role``, ``text``) turns of a formatted example, as they were before escaping."""

    def read(turn: Column) -> Column:
        role, said = (unescape(substring_index(turn, _SAYS, side)) for side in (1, -1))
        return struct(role.alias("role"), said.alias("text"))

    return transform(
        regexp_extract_all(text, lit(f"(?s){_OPEN}(.*?){_CLOSE}"), 1), read
    )


def extract_target() -> Column:
    """The text under an example's loss mask, as it was before escaping."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return unescape(substring("text", start + 1, end - start))


def _explode_targets(conversations: DataFrame) -> DataFrame:
    """One row per target.

    A conversation's examples grow with the square of its length, so only its first bundle is made
    where it was assembled. The others are dealt over all tasks.
    """
    size = _EXAMPLES_PER_CHUNK
    first = conversations.select(
        "conv_id", "text", F.slice("targets", 1, size).alias("targets")
    )
    later = (
        conversations.where(F.size("targets") > size)
        .withColumn(
            "from", explode(sequence(lit(size + 1), F.size("targets"), lit(size)))
        )
        .withColumn("targets", F.slice("targets", col("from"), size))
        .withColumn("text", left("text", element_at("targets", -1)["end"].cast("int")))
        .repartition(get_shuffle_partitions(conversations), "conv_id", "from")
        .drop("from")
    )
    return first.unionByName(later).select("conv_id", "text", inline("targets"))
