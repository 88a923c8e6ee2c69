"""Chat logs as training text, without the snapshots that a longer conversation contains.

Many loggers store a conversation anew after every turn. A rolling hash of each conversation's turns
shows which conversations are the beginning of another, and an anti-join keeps only the maximal ones.

Input rows are turns: ``conv_id``, a number ``turn``, ``role`` and ``text``. Only the order of the numbers
matters. A turn without ``conv_id`` takes no part, one without a number comes last, a null role is
``unknown`` and a null text is empty. Identical rows are one turn; different rows with one number are all
kept, in the order of their digests. Other columns are ignored. Only built-in functions are used. Conversations
are compared by digests alone, and texts are shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lead,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from roadflow.llm.corpus import text
from roadflow.session import stash

_TURN_KEY = ["conv_id", "turn", "digest"]
_PART_KEY = ["conv_id", "part"]
_HASH_COLUMNS = ["high", "low"]
_NULL_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``before_role``, role, ``after_role``, text and ``after_text``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render the conversations that begin no longer one. Of identical ones the smallest id stays.

    Returns ``conv_id``, ``part``, ``n_turns``, ``copies``, ``text`` and ``trained``: the ranges of characters
    that hold the trained role's texts with their closing marks. The ranges come from lengths, so a text that
    quotes the template cannot shift them. A conversation is one row, part 0, however long it is. For logs
    too long for a row, ``turns_per_part`` lets them continue in further parts, each rendered on its own.
    """
    rows = _hash_turns(turns)
    prefixes = stash(_prefix_hashes(rows.select(*_TURN_KEY)))
    kept = stash(_find_maximal_conversations(prefixes))
    if turns_per_part is None:
        retained = (
            rows.repartition("conv_id")
            .join(kept, "conv_id")
            .withColumn("part", lit(0).cast("long"))
        )
    else:
        parts = prefixes.select(
            *_TURN_KEY, expr(f"position div {turns_per_part}").alias("part")
        ).join(kept, "conv_id")
        retained = rows.join(parts, _TURN_KEY).repartition(*_PART_KEY)

    head = concat(lit(template.before_role), "role", lit(template.after_role))
    rendered = retained.distinct().withColumns(
        {
            "is_trained": col("role") == template.trained_role,
            "head": char_length(head),
            "text": concat(head, "text", lit(template.after_text)),
        }
    )
    end = F.sum(char_length("text")).over(
        Window.partitionBy(*_PART_KEY).orderBy("turn", "digest")
    )
    span = struct(
        (col("end") - char_length("text") + col("head")).alias("start"), "end"
    )
    in_order = sort_array(collect_list(struct("turn", "digest", "text")))
    return (
        rendered.withColumn("end", end)
        .groupBy(*_PART_KEY)
        .agg(
            count("*").alias("n_turns"),
            F.max("copies").alias("copies"),
            array_join(in_order["text"], "").alias("text"),
            sort_array(collect_list(when(col("is_trained"), span))).alias("trained"),
        )
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown"))
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_NULL_TURN_SENTINEL)).alias("turn"),
        unhex(md5(concat(md5(role), text()))).alias("digest"),
        role.alias("role"),
        text().alias("text"),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and the number of ``copies`` of each distinct conversation that no other continues."""
    first = F.min("conv_id").alias("conv_id")
    copies = count("*").alias("copies")
    ends = prefixes.filter("is_last").groupBy(*_HASH_COLUMNS).agg(first, copies)
    continued = prefixes.filter("NOT is_last").select(*_HASH_COLUMNS).distinct()
    return ends.join(continued, _HASH_COLUMNS, "left_anti").select("conv_id", "copies")


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Number each conversation's distinct turns, and roll a 128-bit hash of position and content over them."""
    in_order = Window.partitionBy("conv_id").orderBy("turn", "digest")
    numbered = (
        turns.repartition("conv_id")
        .distinct()
        .withColumns(
            {
                "position": count("*").over(in_order) - 1,
                "is_last": lead("turn").over(in_order).isNull(),
            }
        )
    )
    return numbered.withColumns(
        {
            half: bit_xor(xxhash64(lit(half), "position", "digest")).over(in_order)
            for half in _HASH_COLUMNS
        }
    )
