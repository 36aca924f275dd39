"""Language identification by a recurrent network that reads bytes.

Two small gated recurrent layers read a text's UTF-8 bytes, one forwards and
one backwards. From both states a softmax labels every position, and the
probabilities of the positions within letters are averaged over the document.
The network is trained here, by backpropagation through time in numpy, on a
bounded sample of labelled texts. Texts are read in stretches of a fixed
length, many at a time, so one long text takes no longer than many short ones.

Arrays keep the units in rows and the stretches in columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopvault.llm.textbytes import result_schema, text_blocks

UNDETERMINED = "und"
STRETCH = 64
#: Text bytes cut into stretches at once; their places take many times the size.
LABELLED_BYTES = 512 << 10
#: Bytes that stand in letters: ASCII letters and all of a character beyond ASCII.
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True


class GatedLayer:
    """One direction: update gate, reset gate and candidate over ``units``.

    ``inputs`` holds what each of the 256 byte values adds to the gates, so an
    embedding and its weights are a single table.
    """

    def __init__(self, units: int, rng: np.random.Generator) -> None:
        self.units = units
        self.inputs = rng.normal(0, 0.3, (3 * units, 256)).astype(np.float32)
        self.states = rng.normal(0, 0.3, (3 * units, units)).astype(np.float32)

    def read(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each row of ``steps`` (positions x stretches)."""
        u = self.units
        state = np.zeros((u, steps.shape[1]), np.float32)
        out = np.empty((len(steps), *state.shape), np.float32)
        for t, values in enumerate(steps.astype(np.intp)):
            added = np.empty((3 * u, len(values)), np.float32)
            self.inputs.take(values, axis=1, out=added, mode="clip")
            carried = self.states @ state
            gates, candidate = added[: 2 * u], added[2 * u :]
            gates += carried[: 2 * u]
            # The logistic function as a halved and shifted hyperbolic tangent.
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[u:] * carried[2 * u :]
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((state, gates, candidate, carried[2 * u :]))
            state = candidate + gates[:u] * (state - candidate)
            out[t] = state
        return out

    def learn(self, steps: np.ndarray, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of both tables, walking back through the positions."""
        u = self.units
        at_inputs, to_states = np.empty((3 * u, *steps.shape), np.float32), np.zeros_like(self.states)
        slope = np.zeros_like(slopes[0])
        for t in range(len(steps) - 1, -1, -1):
            before, gates, candidate, carried = kept[t]
            update, reset = gates[:u], gates[u:]
            slope = slope + slopes[t]
            at_candidate = slope * (1 - update) * (1 - candidate**2)
            at_update = slope * (before - candidate) * update * (1 - update)
            at_reset = at_candidate * carried * reset * (1 - reset)
            at_carried = np.concatenate([at_update, at_reset, at_candidate * reset])
            at_inputs[:, t] = np.concatenate([at_update, at_reset, at_candidate])
            to_states += at_carried @ before.T
            slope = slope * update + self.states.T @ at_carried
        to_inputs = [np.bincount(steps.ravel(), unit.ravel(), 256) for unit in at_inputs]
        return [np.array(to_inputs, np.float32), to_states]


class Labeller:
    """Both directions and the softmax over them, at every position."""

    def __init__(self, languages: list[str], units: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.layers = [GatedLayer(units, rng), GatedLayer(units, rng)]
        self.output = rng.normal(0, 0.3, (len(languages), 2 * units + 1)).astype(np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.layers[0].inputs, self.layers[0].states, self.layers[1].inputs, self.layers[1].states, self.output]

    def label(self, steps: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities (positions x languages x stretches) and both layers' states."""
        ahead = self.layers[0].read(steps, kept and kept[0])
        back = self.layers[1].read(steps[::-1], kept and kept[1])[::-1]
        u = self.layers[0].units
        scores = self.output[:, :u] @ ahead
        scores += self.output[:, u : 2 * u] @ back
        scores += self.output[:, 2 * u :]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, ahead, back

    def gradients(self, steps: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over the positions within letters."""
        kept: tuple[list, list] = ([], [])
        slopes, ahead, back = self.label(steps, kept)
        slopes[:, classes, np.arange(len(classes))] -= 1
        counted = LETTER[steps]
        slopes *= counted[:, None] / max(1, counted.sum())
        states = np.concatenate([ahead, back, np.ones_like(ahead[:, :1])], axis=1)
        to_output = np.einsum("tks,tus->ku", slopes, states, optimize=True)
        below, u = self.output.T @ slopes, self.layers[0].units
        forwards = self.layers[0].learn(steps, kept[0], below[:, :u])
        backwards = self.layers[1].learn(steps[::-1], kept[1], below[::-1, u : 2 * u])
        return [*forwards, *backwards, to_output]


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into stretches, the last one of each filled up with zero
    bytes: bytes by position and stretch, and the text of each stretch."""
    counts = -(-np.diff(bounds) // STRETCH)
    rows = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    starts = bounds[:-1][rows] + (np.arange(len(rows)) - first[rows]) * STRETCH
    places = starts + np.arange(STRETCH)[:, None]
    padded = np.append(data, np.uint8(0))
    return padded[np.where(places < bounds[1:][rows], places, len(data))], rows


def train(texts: list[str], names: list[str], units: int, rounds: int, batch: int, seed: int = 5) -> Labeller:
    """Fit a labeller with Adam; every batch draws stretches evenly over the languages."""
    languages = sorted(set(names))
    labeller, rng = Labeller(languages, units), np.random.default_rng(seed)
    cut = [stretches(data, bounds) for _, _, data, bounds in text_blocks(pa.array(texts, pa.large_string()), 1 << 40)]
    steps, rows = cut[0]
    classes = np.array([languages.index(name) for name in names])[rows]
    pools = [np.flatnonzero(classes == k) for k in range(len(languages))]
    pools = [pool for pool in pools if len(pool)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in labeller.weights()]
    for i in range(1, rounds + 1):
        drawn = np.concatenate([rng.choice(pool, max(1, batch // len(pools))) for pool in pools])
        rate = 0.02 * min(1, 2 - 2 * i / (rounds + 1))
        for weights, slope, (mean, square) in zip(labeller.weights(), labeller.gradients(steps[:, drawn], classes[drawn]), moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights -= rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return labeller


def pooled(labeller: Labeller, data: np.ndarray, bounds: np.ndarray, width: int = 1024) -> np.ndarray:
    """Mean probability of each language over each text's positions within letters."""
    steps, rows = stretches(data, bounds)
    total = np.zeros((len(labeller.languages), len(bounds) - 1))
    counted = np.zeros(len(bounds) - 1)
    for at in range(0, len(rows), width):
        part, owners = steps[:, at : at + width], rows[at : at + width]
        letters = LETTER[part]
        chances = np.einsum("tks,ts->ks", labeller.label(part)[0], letters.astype(np.float32))
        for k, chance in enumerate(chances):
            total[k] += np.bincount(owners, chance, len(counted))
        counted += np.bincount(owners, letters.sum(axis=0), len(counted))
    return total / np.maximum(1, counted)


def identify_languages(
    documents: DataFrame,
    examples: DataFrame,
    examples_per_language: int = 250,
    units: int = 8,
    rounds: int = 250,
    batch: int = 256,
    columns: tuple[str, ...] = ("doc_id",),
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """``columns`` of every document, ``language`` and ``score``, the pooled
    probability of that language.

    ``examples`` has texts and their languages; for each language at most
    ``examples_per_language`` texts, picked by hash, are fetched for training.
    A null text, one without a letter, and every text when there are no
    examples is ``und`` with score 0. Repeated rows are each labelled.
    """
    known = examples.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("language"), F.xxhash64(text_column).alias("mark")).dropna()
    # Hashes are ranked without their texts; the chosen few are read afterwards.
    ranked = known.select("language", "mark").distinct().withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy("mark")))
    chosen = ranked.where(F.col("rank") <= examples_per_language).drop("rank")
    sample = known.join(F.broadcast(chosen), ["language", "mark"]).dropDuplicates(["language", "mark"]).orderBy("language", "mark").collect()
    labeller = train([row.text for row in sample], [row.language for row in sample], units, rounds, batch) if sample else None
    shared = documents.sparkSession.sparkContext.broadcast(labeller)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = shared.value
        for rows in batches:
            named, scores = [], []
            for first, last, data, bounds in text_blocks(rows.column(n), LABELLED_BYTES):
                if labeller is None:
                    named += [UNDETERMINED] * (last - first)
                    scores += [0.0] * (last - first)
                    continue
                chances = pooled(labeller, data, bounds)
                plain = np.add.reduceat(np.append(LETTER[data] & (data < 128), False), bounds[:-1]) * (np.diff(bounds) > 0)
                for i, (best, score) in enumerate(zip(chances.argmax(axis=0), chances.max(axis=0))):
                    lettered = plain[i] or any(c.isalpha() for c in rows.column(n)[first + i].as_py() or "")
                    named.append(labeller.languages[best] if lettered else UNDETERMINED)
                    scores.append(min(1.0, float(score)) if lettered else 0.0)
            yield pa.RecordBatch.from_arrays([*rows.columns[:n], pa.array(named, pa.string()), pa.array(scores, pa.float64())], schema=target)

    n = len(columns)
    rows = documents.select(*(F.col(name).alias(f"c{i}") for i, name in enumerate(columns)), F.col(text_column).alias("text"))
    schema, target = result_schema(rows, "language string, score double", n)
    return rows.mapInArrow(identify, schema).toDF(*columns, "language", "score")
