"""Chat formatting: recover who speaks in a plain transcript, then render it.

A transcript is lines of text, with or without speaker names. A hidden Markov
model has two states per role: the first line of a turn, and any further line.
It sees the speaker marker of a line, whether the line asks a question, its
length, and whether an empty line came before. Viterbi's algorithm finds the
likeliest roles of all lines together, so a turn without a marker gets its role
from its neighbours and its form.

The model is counts, taken with Spark from transcripts whose roles are known. They
also tell which names are speakers: those that begin a fair share of some role's
turns. Other words before a colon are ordinary text, and stay in it.

Defined results: a NULL or blank transcript has no turns. Empty lines part
paragraphs and belong to no state. The delimiters of the rendered form are
defused where a text contains them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage

#: A name that begins such a share of a role's turns, or more, is a speaker.
SPEAKER_SHARE = 0.01
NO_MARKER = "-"

_NAME = r"[^\W_]+(?:[ .'-]{1,2}[^\W_]+){0,3}"
_MARKER = re.compile(rf"\s*[#>*\[(]*\s*({_NAME})\s*[\])*]*\s*[:>](?!//)\s*")


def line_features(
    lines: Iterable[str], speakers: set[str] | None = None
) -> list[tuple[int, str, tuple[str, ...]]]:
    """(line number, text without its marker, features) of each line with text.

    Without ``speakers``, any name before a colon is taken for a marker.
    """
    found, after_gap = [], False
    for number, line in enumerate(lines):
        if not line.strip():
            after_gap = True
            continue
        match = _MARKER.match(line)
        if match and speakers is not None and match[1].lower() not in speakers:
            match = None
        marker = match[1].lower() if match else NO_MARKER
        words = line.count(" ") + 1
        features = (
            f"marker {marker}",
            f"asks {line.rstrip().endswith('?')}",
            f"length {min(7, words.bit_length())}",
            f"gap {after_gap}",
        )
        found.append((number, line[match.end() :] if match else line, features))
        after_gap = False
    return found


class TurnModel:
    """Log probabilities of features and of steps between states."""

    def __init__(self, features: list[tuple], steps: list[tuple]):
        """``features`` holds (role, first, feature, count), ``steps`` (role or
        None for the start, next role, count)."""
        self.roles = sorted({row[0] for row in features})
        n = len(self.roles)
        at = {role: i for i, role in enumerate(self.roles)}
        counts: dict[str, np.ndarray] = {}
        totals = np.ones(2 * n)
        for role, first, feature, count in features:
            state = at[role] + (0 if first else n)
            counts.setdefault(feature, np.full(2 * n, 0.1))[state] += count
            if feature.startswith("gap "):
                totals[state] += count
        self.features = {f: np.log(c / totals) for f, c in counts.items()}
        self.speakers = {f.removeprefix("marker ") for f in counts if f.startswith("marker ")} - {NO_MARKER}
        begin, turn = np.full(n, 0.1), np.full((n, n), 0.1)
        for role, following, count in steps:
            if following in at:
                if role is None:
                    begin[at[following]] += count
                elif role in at:
                    turn[at[role], at[following]] += count
        further, first = totals[n:], totals[:n]
        stay = further / (further + first)
        self.start = np.concatenate([np.log(begin / begin.sum()), np.full(n, -1e9)])
        go = np.log((1 - stay)[:, None] * turn / turn.sum(axis=1, keepdims=True))
        same = np.where(np.eye(n, dtype=bool), np.log(stay)[:, None], -1e9)
        self.steps = np.tile(np.hstack([go, same]), (2, 1))

    def emission(self, features: tuple[str, ...]) -> np.ndarray:
        total = np.zeros(2 * len(self.roles))
        for feature in features:
            total = total + self.features.get(feature, 0)
        return total

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """(role, text) of each turn, by the likeliest sequence of states."""
        lines = (transcript or "").split("\n")
        seen = line_features(lines, self.speakers)
        if not seen or not self.roles:
            return []
        score = self.start + self.emission(seen[0][2])
        back = []
        for _, _, features in seen[1:]:
            paths = score[:, None] + self.steps
            back.append(paths.argmax(axis=0))
            score = paths.max(axis=0) + self.emission(features)
        states = [int(score.argmax())]
        for choice in reversed(back):
            states.append(int(choice[states[-1]]))
        turns: list[tuple[str, list[str]]] = []
        last = 0
        for (number, text, _), state in zip(seen, reversed(states)):
            if state < len(self.roles):
                turns.append((self.roles[state], [text]))
            else:
                turns[-1][1].extend([""] * (number - last - 1) + [lines[number]])
            last = number
        return [(role, "\n".join(text)) for role, text in turns]


def fit_turn_model(turns: DataFrame) -> TurnModel:
    """Learn from turns with known roles, as they stand in transcripts.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, the text with
    its speaker marker if it has one. Rows with a NULL in one of them are ignored.
    """
    usable = turns.select("conv_id", "turn", "role", "text").dropna()

    @F.arrow_udf("array<string>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                [f"{int(i == 0)}{f}" for i, line in enumerate(line_features(t.split("\n"))) for f in line[2]]
                for t in texts.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    counts = stage(
        usable.select("role", F.explode(features("text")).alias("feature")).groupBy("role", "feature").count(),
        run_folder(turns.sparkSession, "transcripts"),
        "features",
    )
    begun = counts.filter("feature like '1gap %'").groupBy("role").agg(F.sum("count").alias("turns"))
    names = (
        counts.filter("feature like '1marker %'")
        .join(begun, "role")
        .filter(F.col("count") >= SPEAKER_SHARE * F.col("turns"))
        .select(F.substring("feature", 2, 1 << 30))
        .distinct()
    )
    markers = [row[0] for row in names.collect()]  # at most 1 / SPEAKER_SHARE for each role
    marker = F.col("feature").substr(2, 7) == "marker "
    named = F.substring("feature", 2, 1 << 30).isin(markers)
    unnamed = F.concat(F.substring("feature", 1, 1), F.lit(f"marker {NO_MARKER}"))
    counts = (
        counts.groupBy("role", F.when(marker & ~named, unnamed).otherwise(F.col("feature")).alias("feature"))
        .agg(F.sum("count").alias("count"))
        .collect()
    )
    spoken = usable.groupBy("conv_id", "turn").agg(F.min("role").alias("role"))
    before = spoken.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("role").alias("before"))
    steps = spoken.join(before, ["conv_id", "turn"], "left").groupBy("before", "role").count().collect()
    return TurnModel(
        [(r.role, r.feature[0] == "1", r.feature[1:], r["count"]) for r in counts],
        [(s.before, s.role, s["count"]) for s in steps],
    )


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(
        f"<|im_start|>{role}\n{text.replace('<|im_', '< |im_')}<|im_end|>\n" for role, text in turns
    )


def format_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """``transcripts`` with ``turns``, (role, text) each, and ``rendered``."""

    @F.arrow_udf("struct<turns:array<struct<role:string,text:string>>,rendered:string>")
    def parse(texts: pa.Array) -> pa.Array:
        found = [model.turns(t) for t in texts.to_pylist()]
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        rows = [[{"role": r, "text": t} for r, t in turns] for turns in found]
        return pa.StructArray.from_arrays(
            [pa.array(rows, pa.list_(turn)), pa.array([render(t) for t in found], pa.string())],
            names=["turns", "rendered"],
        )

    parsed = transcripts.withColumn("_parsed", parse.asNondeterministic()("transcript"))
    return parsed.withColumns(
        {"turns": F.col("_parsed.turns"), "rendered": F.col("_parsed.rendered")}
    ).drop("_parsed")
