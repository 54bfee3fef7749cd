"""Quality rules: which lines of a text are content, by a linear-chain conditional random field.

Every line with a word gets a state, content or boilerplate. A state's weight
comes from how the line is built and from the state of the line before it; the
Viterbi algorithm finds the best sequence. A document is kept if it passes the
plain word counts and enough of its words stand in content lines.

The field is fitted to documents that reviewers labelled good or bad: lines of
good ones serve as content and those of bad ones as boilerplate. Good documents
hold some bad lines and the other way round, which regular weights absorb.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import labelled_sample
from tillroll.llm.text_stats import STATISTICS, statistics

N_LINE_FEATURES = len(STATISTICS) + 3
#: Labelled documents used for fitting at most.
MAX_LABELLED = 2000
STEPS = 200
#: Pull towards 0. That on the steps is strong: as fitted chains never change state, they overstate how states stick.
DECAY, STEP_DECAY = 1e-6, 1e-1
#: Longer documents are fitted as several sequences of this many lines.
FIT_LINES = 64

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Share of words in content lines from which a document is kept.
MIN_CONTENT = 0.5
RULE_SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"

VERDICTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean"


def lines_of(text: str | None) -> list[tuple[bytes, list[bytes]]]:
    """Lines that have a word, with their words."""
    split = [(line, line.split()) for line in (text or "").encode().split(b"\n")]
    return [(line, words) for line, words in split if words]


def line_features(lines: list[tuple[bytes, list[bytes]]]) -> np.ndarray:
    """A row per line: its statistics, whether it repeats an earlier line, whether it ends a sentence, and 1."""
    seen, rows = set(), []
    for line, words in lines:
        rows.append([*statistics(line, words), float(line in seen), float(words[-1][-1:] in b".?!:\"'"), 1.0])
        seen.add(line)
    return np.array(rows, float).reshape(-1, N_LINE_FEATURES)


@dataclass
class LineField:
    """`weights` speak for content; `steps[i, j]` for state j after state i (0 boilerplate, 1 content)."""

    weights: np.ndarray
    steps: np.ndarray

    def content_lines(self, rows: np.ndarray) -> list[bool]:
        """Viterbi decoding: for each line whether the best sequence has it as content."""
        (bad_bad, bad_good), (good_bad, good_good) = self.steps.tolist()
        bad, good, back = 0.0, 0.0, []
        for nth, speaks in enumerate((rows @ self.weights).tolist()):
            if nth:
                from_bad, from_good = bad + bad_good < good + good_good, bad + bad_bad < good + good_bad
                back.append((from_good, from_bad))
                bad, good = max(bad + bad_bad, good + good_bad), max(bad + bad_good, good + good_good)
            good += speaks
        state = good >= bad
        states = [state]
        for step in reversed(back):
            state = step[state]
            states.append(state)
        return states[::-1]


def fit(chains: list[tuple[np.ndarray, int]]) -> LineField:
    """Maximum likelihood of the lines' states by Adam; a chain is the features of lines that share a state.

    Without chains every line counts as content.
    """
    field = LineField(np.zeros(N_LINE_FEATURES), np.zeros((2, 2)))
    parts = sorted(((rows[at : at + FIT_LINES], state) for rows, state in chains for at in range(0, len(rows), FIT_LINES)), key=lambda c: -len(c[0]))
    if not parts:
        field.weights[-1] = 1.0
        return field
    sizes, states = np.array([len(rows) for rows, _ in parts]), np.array([state for _, state in parts])
    padded = np.zeros((sizes[0], len(parts), N_LINE_FEATURES))
    for i, (rows, _) in enumerate(parts):
        padded[: len(rows), i] = rows
    active = [int((sizes > t).sum()) for t in range(sizes[0])]  # longest first, so the first ones go on
    total, mean, square = sizes.sum(), np.zeros(N_LINE_FEATURES + 4), np.zeros(N_LINE_FEATURES + 4)
    for step in range(1, STEPS + 1):
        speaks = padded @ field.weights
        forward = np.zeros((sizes[0], len(parts), 2))
        forward[0, :, 1] = speaks[0]
        for t in range(1, sizes[0]):
            n = active[t]
            forward[t, :n] = np.logaddexp(forward[t - 1, :n, :1] + field.steps[0], forward[t - 1, :n, 1:] + field.steps[1])
            forward[t, :n, 1] += speaks[t, :n]
        slope, moves = np.zeros(N_LINE_FEATURES), np.zeros((2, 2))
        likely = np.zeros((len(parts), 2))
        for t in range(sizes[0] - 1, -1, -1):
            n, further = active[t], active[t + 1] if t + 1 < sizes[0] else 0
            ends = forward[t, further:n]
            likely[further:n] = np.exp(ends - np.logaddexp(ends[:, :1], ends[:, 1:]))
            if further:
                # Chance of each pair of states, from that of the later one.
                pair = forward[t, :further, :, None] + field.steps
                pair = np.exp(pair - np.logaddexp(pair[:, :1], pair[:, 1:])) * likely[:further, None, :]
                moves += pair.sum(0)
                likely[:further] = pair.sum(2)
            slope += ((states[:n] - likely[:n, 1])[:, None] * padded[t, :n]).sum(0)
        true_moves = np.diag([((sizes - 1) * (states == s)).sum() for s in (0, 1)])
        rise = np.concatenate([slope, (true_moves - moves).ravel()]) / total - np.concatenate([DECAY * field.weights, STEP_DECAY * field.steps.ravel()])
        mean, square = 0.9 * mean + 0.1 * rise, 0.99 * square + 0.01 * rise**2
        change = 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        field.weights += change[:N_LINE_FEATURES]
        field.steps += change[N_LINE_FEATURES:].reshape(2, 2)
    return field


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = MAX_LABELLED) -> LineField:
    """Fit on the lines of at most `max_labelled` labelled documents; only line features reach the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [line_features(lines_of(text.as_py())).tobytes() for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "label": batch["label"], "rows": pa.array(rows, pa.binary())})

    sample = labelled_sample(docs.select(F.col("doc_id").cast("long"), "text"), labels, label, max_labelled)
    found = sorted(sample.mapInArrow(extract, "doc_id long, label int, rows binary").collect())
    return fit([(np.frombuffer(r["rows"], float).reshape(-1, N_LINE_FEATURES), r["label"]) for r in found if r["rows"]])


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    upto = covered = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(upto, at)
            upto = at + 3
    return covered


def judge_text(text: str | None, field: LineField) -> tuple:
    """The counts of a text, whether they fail it, its share of content, and whether it is kept."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = lines_of(text)
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    n_symbols = len(data) - len(data.translate(None, RULE_SYMBOLS))
    n_dup_lines = len(lines) - len({line for line, _ in lines})
    n_repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or n_repeated > MAX_REPEATED_SHARE * len(words)
    content = field.content_lines(line_features(lines)) if lines else []
    share = sum(len(w) for (_, w), good in zip(lines, content) if good) / max(1, len(words))
    return len(words), word_chars, n_symbols, n_dup_lines, n_repeated, failed, share, not failed and share >= MIN_CONTENT


def judge_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """Counts and verdict of every whole text, one row per input row, with the columns of VERDICTS.

    `docs` needs `doc_id` and `text`; other columns are ignored. Null, empty
    and blank texts have no words and fail. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    names = [column.split()[0] for column in VERDICTS.split(", ")][1:]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = zip(*[judge_text(text.as_py(), shared.value) for text in batch["text"]])
                yield pa.record_batch({"doc_id": batch["doc_id"], **{name: list(column) for name, column in zip(names, columns)}})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, VERDICTS)


def kept_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of `docs` that are kept, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("boolean")
    def kept(text: pd.Series) -> pd.Series:
        return pd.Series([judge_text(t, shared.value)[-1] for t in text], dtype=bool)

    return docs.where(kept("text"))
