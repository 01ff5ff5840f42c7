"""Log-likelihood of whole texts under a gated recurrent language model.

The next word is predicted in two factors.  A recurrent network gives the
probability of its class from all that came before, and then that of the word among
the words of its class.  The frequent words are sorted by the texts they occur in and
cut into classes of equal size, so that a class tells of language and topic.  All
other words, seen or not, fall in classes by their last letter, where a word has the
share that it has in the corpus.  Both softmaxes start from the corpus's counts.

Every text is turned into codes of its words once.  Every task trains a copy of the
network on all its texts, by backpropagation through windows of words with the state
carried from window to window, and the copies are averaged.  An eighth of the texts
makes the network that the copies for all others start from.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.llm.segments import list_ends, text_slices
from zonestream.session import run_dir

UNITS = 32              # numbers in the network's state
WINDOW = 32             # words through which errors are carried back
LANES = 256             # texts that are read side by side, fewer where there is little text
TEXT_CLASSES = 64       # classes of frequent words
CLASS_WORDS = 64        # words in each of them
CLASSED_WORDS = TEXT_CLASSES * CLASS_WORDS
LETTER_CLASSES = 16
END = TEXT_CLASSES + LETTER_CLASSES       # class of the end of a text
END_CODE = CLASSED_WORDS + LETTER_CLASSES  # codes: frequent words by class, letter classes, the end
CLASS_OF = np.append(np.repeat(np.arange(TEXT_CLASSES), CLASS_WORDS), np.arange(TEXT_CLASSES, END + 1))
LISTED_WORDS = 100_000  # at most so many frequent words whose counts every task holds; the others' are joined
TEXT_GROUPS = 512       # sums that tell in which texts a frequent word occurs
TEXT_BYTES = 8 << 20    # text that is worked on at once
BLOCK = 4096            # weights that are averaged together
RATE = 0.01
FAINT = 1e-4            # slopes well below it hardly move a weight, so that rare words are not learned by heart
LARGEST = 2             # weights stay within it, so that no exponential overflows


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Place of each word among the distinct ones, these, and the words up to and with each text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    real = np.asarray(pc.binary_length(words.values)) > 0
    coded = words.values.filter(pa.array(real)).dictionary_encode()
    return np.asarray(coded.indices), coded.dictionary.to_pylist(), list_ends(words, np.cumsum(real))


def _choose(score: np.ndarray, target: np.ndarray, weight: np.ndarray | None) -> np.ndarray:
    """Log probability of each row's target under a softmax; with weights, ``score`` becomes the slope."""
    rows = np.arange(len(score))
    own = score[rows, target]
    np.exp(score, out=score)
    total = score @ np.ones(score.shape[1], np.float32)
    if weight is not None:
        score *= (weight / total)[:, None]
        score[rows, target] -= weight
    return own - np.log(total)


class Network:
    """One gated layer that reads classes and predicts the next class and the word in it.

    ``class_prior`` and ``word_prior`` are log frequencies, to which the weights add.
    """

    def __init__(self, class_prior: np.ndarray, word_prior: np.ndarray, weights: np.ndarray | None = None):
        shapes = [(END + 1, 2 * UNITS), (UNITS, 2 * UNITS), (UNITS, END + 1), (END + 1,),
                  (TEXT_CLASSES, UNITS, CLASS_WORDS), (TEXT_CLASSES, CLASS_WORDS)]
        sizes = np.cumsum([0, *map(np.prod, shapes)])
        if weights is None:
            weights = np.random.default_rng(1).normal(0, 0.1, sizes[-1])
            weights[sizes[2]:] = 0
        self.class_prior, self.word_prior = class_prior.astype(np.float32), word_prior.astype(np.float32)
        self.weights = np.array(weights, np.float32)
        self.slope, self.square, self.steps = np.zeros_like(self.weights), np.zeros_like(self.weights), 0
        self.enter, self.turn, self.leave, self.base, self.words, self.word_base = (
            self.weights[a:b].reshape(shape) for a, b, shape in zip(sizes, sizes[1:], shapes))

    def window(self, seen: np.ndarray, said: np.ndarray, real: np.ndarray, state: np.ndarray,
               learn: float) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word of a window (steps by lanes), and the state after it.

        ``seen`` and ``said`` are the codes before and at each place.  After the end
        of a text the state starts from zero.  ``learn`` is the size of the step that the
        weights take, 0 for none and 1 for a full window.
        """
        steps, lanes = seen.shape
        seen = CLASS_OF[seen]
        entered, goes_on = self.enter[seen], (seen != END)[..., None].astype(np.float32)
        before, after, gates, news = (np.empty((steps, lanes, UNITS), np.float32) for _ in range(4))
        for t in range(steps):
            np.multiply(state, goes_on[t], out=before[t])
            both = before[t] @ self.turn
            both += entered[t]
            np.tanh(both, out=both)
            gates[t], news[t] = 0.5 + 0.5 * both[:, :UNITS], both[:, UNITS:]
            state = after[t]
            np.subtract(news[t], before[t], out=state)
            state *= gates[t]
            state += before[t]

        flat, codes = after.reshape(-1, UNITS), said.ravel()
        classes = CLASS_OF[codes]
        weight = (real.ravel() / max(1, real.sum())).astype(np.float32) if learn else None
        error = flat @ self.leave
        error += self.base + self.class_prior
        log = _choose(error, classes, weight)
        if learn:
            back, words, word_base = error @ self.leave.T, np.zeros_like(self.words), np.zeros_like(self.word_base)
        order = np.argsort(classes.astype(np.int16), kind="stable")
        ends = np.searchsorted(classes[order], np.arange(TEXT_CLASSES + 1))
        for c in np.flatnonzero(np.diff(ends)):
            own = order[ends[c]:ends[c + 1]]
            inner = flat[own]
            word = inner @ self.words[c]
            word += self.word_base[c] + self.word_prior[c]
            log[own] += _choose(word, codes[own] % CLASS_WORDS, weight[own] if learn else None)
            if learn:
                back[own] += word @ self.words[c].T
                words[c], word_base[c] = inner.T @ word, word.sum(0)
        if learn:
            self._learn(seen, goes_on, before, gates, news, back.reshape(steps, lanes, UNITS),
                        [flat.T @ error, error.sum(0), words, word_base], learn)
        return log.reshape(steps, lanes), state

    def _learn(self, seen: np.ndarray, goes_on: np.ndarray, before: np.ndarray, gates: np.ndarray, news: np.ndarray,
               back: np.ndarray, leaving: list[np.ndarray], size: float) -> None:
        steps, lanes = seen.shape
        inner = np.empty((steps, lanes, 2 * UNITS), np.float32)
        by_gate, by_news = (news - before) * gates * (1 - gates) * 2, gates * (1 - news ** 2)
        stays = (1 - gates) * goes_on
        carried = np.zeros((lanes, UNITS), np.float32)
        for t in range(steps - 1, -1, -1):
            carried += back[t]
            np.multiply(carried, by_gate[t], out=inner[t, :, :UNITS])
            np.multiply(carried, by_news[t], out=inner[t, :, UNITS:])
            carried *= stays[t]
            carried += (inner[t] @ self.turn.T) * goes_on[t]
        inner = inner.reshape(-1, 2 * UNITS)
        order = np.argsort(seen.ravel().astype(np.int16), kind="stable")
        by_class, ends = inner[order], np.searchsorted(seen.ravel()[order], np.arange(END + 2))
        entered = np.stack([np.ones(b - a, np.float32) @ by_class[a:b] for a, b in zip(ends, ends[1:])])
        slope = np.concatenate([x.ravel() for x in (entered, before.reshape(-1, UNITS).T @ inner, *leaving)])
        self.steps += 1
        self.slope += 0.1 * (slope - self.slope)
        self.square += 0.01 * (slope * slope - self.square)
        self.weights -= (size * RATE / (1 - 0.9 ** self.steps) * self.slope
                         / (np.sqrt(self.square / (1 - 0.99 ** self.steps)) + FAINT))
        np.clip(self.weights, -LARGEST, LARGEST, out=self.weights)

    def read(self, codes: np.ndarray, ends: np.ndarray, learn: bool = False) -> np.ndarray:
        """Natural log probability of each text; its codes close with the end's and reach up to ``ends``.

        The texts stand one after another in lanes of about equal length.
        """
        lengths = np.diff(ends, prepend=0)
        lanes: list[list[int]] = [[] for _ in range(int(np.clip(len(codes) // 4096, 16, LANES)))]
        free = [(0, i) for i in range(len(lanes))]
        for text in np.argsort(-lengths, kind="stable"):
            size, lane = free[0]
            lanes[lane].append(text)
            heapq.heapreplace(free, (size + int(lengths[text]), lane))
        free.sort(reverse=True)
        sizes = np.array([size for size, _ in free])
        order = np.array([text for _, lane in free for text in sorted(lanes[lane])], np.int64)
        starts = np.cumsum(lengths[order]) - lengths[order]
        codes = codes[np.repeat((ends - lengths)[order] - starts, lengths[order]) + np.arange(len(codes))]

        logs = np.empty(len(codes), np.float32)
        first = np.cumsum(sizes) - sizes
        state, last = np.zeros((len(sizes), UNITS), np.float32), np.full(len(sizes), END_CODE)
        for at in range(0, sizes[0], WINDOW):
            live = int(np.searchsorted(-sizes, -at))  # lanes that reach this window
            place = at + np.arange(min(WINDOW, sizes[0] - at))[:, None]
            real = place < sizes[:live]
            place = np.where(real, first[:live] + place, 0)
            said = np.where(real, codes[place], END_CODE)
            log, state = self.window(np.concatenate([last[None, :live], said[:-1]]), said, real, state[:live],
                                     learn * real.sum() / (WINDOW * len(sizes)))
            logs[place[real]] = log[real]
            last = said[-1]
        found = np.empty(len(ends))
        found[order] = np.add.reduceat(logs, starts, dtype=np.float64)
        return found


@dataclass
class Words:
    """What every task knows of words: place by word, and by place count, code and share of the letter class."""

    places: dict[str, int]
    counts: np.ndarray
    codes: np.ndarray
    shares: np.ndarray  # log10; 0 for frequent words, whose share the network tells
    letter_totals: np.ndarray  # log10 of what a letter class's words share
    class_prior: np.ndarray
    word_prior: np.ndarray

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place (-1: not listed), code and share of each word."""
        places = np.fromiter((self.places.get(w, -1) for w in words), np.int64, len(words))
        letters = np.fromiter((ord(w[-1]) % LETTER_CLASSES for w in words), np.int64, len(words))
        codes, shares = CLASSED_WORDS + letters, -self.letter_totals[letters]
        if self.places:
            codes, shares = np.where(places >= 0, self.codes[places], codes), np.where(places >= 0, self.shares[places], shares)
        return places, codes, shares


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, 0, TEXT_BYTES):
            places, words, _ = split_words(rows.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()),
                                              pa.array(np.bincount(places, minlength=len(words)))], ["word", "n"])


SUMS = "part long, sums binary"  # doubles


def _occurrences(words: list[str]):
    rank = {w: i for i, w in enumerate(words)}

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(words), TEXT_GROUPS))
        for batch in batches:
            for rows in text_slices(batch, 0, 4 << 20):
                places, distinct, ends = split_words(rows.column(0))
                own = np.fromiter((rank.get(w, -1) for w in distinct), np.int64, len(distinct))[places]
                text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                text, word = np.divmod(np.unique((text * len(words) + own)[own >= 0]), len(words))
                mark = np.asarray(rows.column(1))[text]
                weight = (TEXT_GROUPS + (mark >> 20) % TEXT_GROUPS) * np.where(mark < 0, -1, 1)
                np.add.at(sums, (word, mark % TEXT_GROUPS), weight)
        used = np.flatnonzero(sums.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([sums[i].tobytes() for i in used], pa.binary())],
                                         ["part", "sums"])
    return occurrences


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(*(c.to_pylist() for c in batch.columns)):
            total[part] = total.get(part, 0) + np.frombuffer(sums)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), pa.array([s.tobytes() for s in total.values()], pa.binary())],
                                     ["part", "sums"])


def text_classes(texts: DataFrame, words: list[str]) -> np.ndarray:
    """Class of each frequent word: those that occur in the same texts go together (k-means).

    All texts count.  Each adds its own weight, of either sign, to one of a fixed
    number of sums of every word in it.  The angles between the words' sums are
    about those between their lists of texts, however many texts there are.
    """
    found = np.zeros(len(words), np.int64)
    if not words:
        return found
    occurs = np.zeros((len(words), TEXT_GROUPS), np.float32)
    for r in (texts.select("text", F.xxhash64("doc_id", "text")).mapInArrow(_occurrences(words), SUMS)
              .repartition("part").mapInArrow(_add_up, SUMS).collect()):
        occurs[r["part"]] = np.frombuffer(r["sums"])
    occurs /= np.maximum(1, np.linalg.norm(occurs, axis=1, keepdims=True))
    centres = occurs[:TEXT_CLASSES].copy()
    for _ in range(10):
        found = (occurs @ centres.T).argmax(1)
        for c in range(len(centres)):
            centre = occurs[found == c].sum(0)
            centres[c] = centre / max(1e-6, np.linalg.norm(centre))
    return found


def learn_words(counts: DataFrame, learned: DataFrame, texts: int) -> Words:
    """The words' table from all training texts (``doc_id, text``), their number and the counts of their words."""
    size = F.floor(16 * F.log2("n"))  # under 1,024 sizes, however large the counts
    least, room = None, LISTED_WORDS
    for r in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        least = r["size"]
    top = counts.filter(size >= least).collect() if least is not None else []
    top.sort(key=lambda r: (-r["n"], r["word"]))
    words, n = [r["word"] for r in top], np.array([r["n"] for r in top], np.int64)
    letters = np.array([ord(w[-1]) % LETTER_CLASSES for w in words], np.int64)
    letter = F.ascii(F.substring("word", -1, 1)) % LETTER_CLASSES
    totals = np.ones(LETTER_CLASSES)  # one for all words never seen
    for r in counts.groupBy(letter.alias("letter")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        totals[r["letter"]] += r["n"]
    classed = min(CLASSED_WORDS, len(words))
    np.subtract.at(totals, letters[:classed], n[:classed] + 1)
    alike = np.argsort(text_classes(learned, words[:classed]), kind="stable")
    codes = CLASSED_WORDS + letters
    codes[alike] = np.arange(classed)
    in_word = np.zeros(CLASSED_WORDS)
    in_word[:classed] = n[alike]
    in_word = in_word.reshape(TEXT_CLASSES, CLASS_WORDS)
    in_class = np.concatenate([in_word.sum(1), totals, [texts]])
    shares = np.log10((n + 1) / totals[letters])
    shares[:classed] = 0
    with np.errstate(divide="ignore"):  # a place without a word is never chosen
        word_prior = np.log(in_word / np.maximum(1, in_word.sum(1, keepdims=True)))
    word_prior[in_word.sum(1) == 0] = 0
    return Words({w: i for i, w in enumerate(words)}, n, codes, shares, np.log10(totals),
                 np.log((in_class + 1) / (in_class + 1).sum()), word_prior)


def _encode(words: Words):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows in text_slices(batch, 2, TEXT_BYTES):
                places, distinct, ends = split_words(rows.column(2))
                listed, codes, share = words.look_up(distinct)
                known = listed >= 0
                base = np.where(known, np.log10(words.counts[listed] + 1), 0) if len(words.counts) else np.zeros(len(distinct))
                upto = [np.append(0, np.cumsum(x[places])) for x in (share, base, known.astype(np.int64))]
                share, base, n_known = (x[ends] - x[np.append(0, ends[:-1])] for x in upto)
                others = np.append(0, np.cumsum(~known[places]))[ends]
                rest = pa.array(distinct, pa.string()).take(pa.array(places[~known[places]]))
                codes = np.insert(codes[places].astype(np.int16), ends, END_CODE)
                upto = np.append(0, 2 * (ends + np.arange(1, len(ends) + 1))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(ends))), rows.column(0), rows.column(1),
                     pa.array(np.diff(ends, prepend=0) + 1), pa.array(n_known), pa.array(base), pa.array(share),
                     pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(upto), pa.py_buffer(codes)]),
                     pa.ListArray.from_arrays(pa.array(np.append(0, others).astype(np.int32)), rest)],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "share", "codes", "others"])
                row += len(ends)
    return encode


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(texts.to_pylist()), np.int16),
            np.cumsum(np.asarray(pc.binary_length(texts)), dtype=np.int64) // 2)


def _train(words: Words, start: np.ndarray | None):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, read = Network(words.class_prior, words.word_prior, start), 0
        for batch in batches:
            for rows in text_slices(batch, 0, TEXT_BYTES):
                codes, ends = _codes(rows.column(0))
                network.read(codes, ends, learn=True)
                read += len(codes)
        if read:
            sums = np.append(network.weights.astype(np.float64), 1) * read
            blocks = [sums[a:a + BLOCK].tobytes() for a in range(0, len(sums), BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array(blocks, pa.binary())], ["part", "sums"])
    return train


def learn_network(encoded: DataFrame, words: Words) -> np.ndarray | None:
    """Weights trained on all texts: one copy for each task, averaged by the words read."""
    weights = None
    first = F.pmod(F.xxhash64("row"), F.lit(8)) == 0
    for texts in (encoded.filter(first), encoded.filter(~first)):
        sums = (texts.select("codes").mapInArrow(_train(words, weights), SUMS)
                .repartition("part").mapInArrow(_add_up, SUMS).orderBy("part").collect())
        if sums:
            total = np.frombuffer(b"".join(r["sums"] for r in sums))
            weights = (total[:-1] / total[-1]).astype(np.float32)
    return weights


def _score(words: Words, weights: np.ndarray | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(words.class_prior, words.word_prior, weights)
        for batch in batches:
            for rows in text_slices(batch, 1, TEXT_BYTES):
                found = network.read(*_codes(rows.column(1))) / np.log(10)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found)], ["row", "found"])
    return score


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from those that are not held out.

    ``held_out`` is an SQL condition; where it is null the text is learned from.
    Words are runs of anything but ASCII white space, with A-Z in lower case, and
    one end follows them; a null or empty text is its end alone.  Returns ``doc_id,
    held_out, n_tokens, n_known`` (words seen in training, and the end),
    ``train_tokens, base_score`` (add-one word frequencies) and ``score``.
    Without any text to learn from, the counts are 0 and both scores rest on
    what is never seen.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "language-model")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    learned = rows.filter("not held_out")
    (learned.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
     .write.parquet(f"{path}/counts"))
    counts = spark.read.parquet(f"{path}/counts")
    texts = learned.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = total + texts, distinct + (texts > 0)

    words = learn_words(counts, learned, texts)
    (rows.mapInArrow(_encode(words), "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
                                     "share double, codes binary, others array<string>").write.parquet(f"{path}/encoded"))
    encoded = spark.read.parquet(f"{path}/encoded")
    weights = learn_network(encoded.filter("not held_out"), words)
    encoded.select("row", "codes").mapInArrow(_score(words, weights), "row long, found double").write.parquet(f"{path}/scores")
    others = (encoded.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row")
              .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    end = float(np.log10(texts + 1))
    return (encoded.drop("others", "codes").join(spark.read.parquet(f"{path}/scores"), "row").join(others, "row", "left")
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + more + end - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
                    (F.col("found") + F.col("share") + more).alias("score")))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document; a seventh is held out of the training."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                       "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2")
