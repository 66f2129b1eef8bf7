"""Chat formatting by perspective rotation, in DataFrame functions alone.

A conversation of several people becomes one training example for each of them: that person is the
assistant, the others are users with their names, and the loss is taken on the assistant's words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import with_running_totals
from tillroll.scratch import materialize

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "speaker", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, its role, a line break, its text, ``end`` and another line break."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"

    def heading(self, speaker: Column, perspective: Column) -> Column:
        """What stands before a turn's text."""
        name = F.regexp_replace(
            F.coalesce(speaker, F.lit(self.unknown_speaker)), r"\s", "_"
        )
        role = (
            F.when(speaker == perspective, "assistant")
            .when(speaker == self.system_speaker, "system")
            .otherwise(F.concat(F.lit("user name="), self.defused(name)))
        )
        return F.concat(F.lit(self.start), role, F.lit("\n"))

    def defused(self, text: Column) -> Column:
        """The text with a space put into each marker, so that it cannot forge a turn."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render the ``turns`` (``conv_id``, ``turn``, ``text``, a ``speaker``) once per participant.

    A row is ``conv_id``, ``perspective``, ``part``, ``n_turns``, the rendered ``text``, and
    ``loss_spans``: the ranges [start, stop) of code points that hold the participant's own words
    and their end markers. A long conversation comes in parts, numbered from 0, whose texts add up
    to the whole, so no row or task ever holds more than ``turns_per_part`` turns of it.

    Turns are ordered by number, null last, and ties by speaker and the MD5 of the text. A repeated
    row is one turn, and a null text is empty. The system and null speakers are shown but get no
    perspective, so a conversation of only those gives no row, like an empty table. All turns
    without a ``conv_id`` form one conversation. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    turns = turns.select(
        # Within a struct null equals null, so a plain join can reuse the grouping's partitions.
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.col(speaker).cast("string").alias("speaker"),
        F.unhex(F.md5(text)).alias("digest"),
        F.concat(template.defused(text), F.lit(template.end)).alias("said"),
    )
    overflow = _assign_overflow_parts(turns, turns_per_part)
    dialogues = (
        join_lookup(turns, overflow, "conversation", *_TURN_SORT_COLUMNS)
        .groupBy("conversation", F.zeroifnull("part").alias("part"))
        .agg(F.sort_array(F.collect_set(_turn_struct())).alias("turns"))
    )
    pieces = F.transform(
        "turns",
        lambda turn: F.struct(
            template.heading(turn.speaker, F.col("perspective")).alias("heading"),
            turn.said.alias("said"),
            turn.speaker.eqNullSafe(F.col("perspective")).alias("own"),
        ),
    )
    lines = F.transform(
        "pieces", lambda piece: F.concat(piece.heading, piece.said, F.lit("\n"))
    )
    return (
        dialogues.join(
            _build_perspectives(turns, overflow, template), ["conversation", "part"]
        )
        .withColumn("pieces", pieces)
        .select(
            "conversation.conv_id",
            "perspective",
            "part",
            F.size("pieces").alias("n_turns"),
            F.concat_ws("", lines).alias("text"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def _turn_struct() -> Column:
    return F.struct(*_TURN_SORT_COLUMNS[:-1], F.hex("digest").alias("digest"), "said")


def _assign_overflow_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """The ``part`` of each turn beyond the first part. It holds no text, and is usually small."""
    sizes = turns.groupBy("conversation").count()
    long = materialize(
        sizes.filter(F.col("count") > turns_per_part), "long-conversations"
    )
    places = join_lookup(turns, long, "conversation", how="left_semi").select(
        "conversation", *_TURN_SORT_COLUMNS
    )
    places = places.distinct().withColumn("one", F.lit(1))
    numbered = with_running_totals(
        places, ["conversation"], _TURN_SORT_COLUMNS, ["one"]
    )
    part = F.floor((F.col("running_one") - 1) / turns_per_part).alias("part")
    return materialize(
        numbered.select("conversation", *_TURN_SORT_COLUMNS, part).filter("part > 0"),
        "parts",
    )


def _build_perspectives(
    turns: DataFrame, overflow: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Every participant of a conversation with each of its parts."""
    participants = (
        turns.filter(F.col("speaker") != template.system_speaker)
        .select("conversation", F.col("speaker").alias("perspective"))
        .distinct()
    )
    later = (
        overflow.select("conversation", "part")
        .distinct()
        .join(participants, "conversation")
    )
    return later.unionByName(participants.withColumn("part", F.lit(0)))


def _loss_spans(pieces: Column) -> Column:
    def advance(so_far: Column, piece: Column) -> Column:
        start = so_far.at + F.length(piece.heading)
        stop = start + F.length(piece.said)
        span = F.struct(start.alias("start"), stop.alias("stop"))
        spans = F.when(piece.own, F.array_append(so_far.spans, span)).otherwise(
            so_far.spans
        )
        return F.struct((stop + 1).alias("at"), spans.alias("spans"))

    nothing = F.struct(F.lit(0), F.array()).cast(
        "struct<at: int, spans: array<struct<start: int, stop: int>>>"
    )
    return F.aggregate(pieces, nothing, advance).spans
