"""Language-model scores of whole documents from a gated recurrent network.

The output softmax is factored by word class: the network predicts the class of
the next word from everything before it, and the word's share of its class
comes from counts over the whole corpus. So the network stays small while the
vocabulary grows with the data, and every word, also one never seen, has a
probability. Training backpropagates through windows of a few dozen words;
training and scoring both carry the state from window to window, so a score
covers the complete document. All training texts are learned from: tasks update
copies of the network on their own texts, and the copies are averaged a few times.

Words are whatever white space separates, with A-Z in lower case, and every
document ends with an end token. A word is known by a 64-bit key: 47 bits of
hash and its last two bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.llm.texts import bound_batches, text_function
from snapmetrics.plans.storage import fresh_location, write_parquet

END = b""
OTHER = 0


class WordKeys(dict):
    """Word to key, computed once per word and kept up to a bound of entries."""

    def __init__(self, most: int = 500_000) -> None:
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        key = self[word] = (xxhash.xxh3_64_intdigest(word) >> 17 << 16) | int.from_bytes(word[-2:], "little")
        return key

    def of_text(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        words.append(END)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class WordClasses:
    """Frequent words are classes of their own; others share the class of their ending, or 0.

    The last two bytes tell languages and inflections apart. ``log_sizes`` holds
    the log10 of the words counted in each class.
    """

    words: np.ndarray
    kinds: np.ndarray
    endings: np.ndarray
    log_sizes: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[place] == keys, self.kinds[place], self.endings[keys & 0xFFFF])

    def of_texts(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        return np.split(self.of(np.concatenate(texts)), np.cumsum([len(t) for t in texts])[:-1]) if texts else []


def choose_classes(counts: DataFrame, n_words: int = 30, n_classes: int = 96) -> WordClasses:
    """The end token, the commonest words and the commonest endings of the rest, from all words and their counts."""
    end, word = WordKeys()[END], F.col("word")
    common = counts.where(word != end).orderBy(F.desc("n"), "word").limit(n_words).collect()
    named = [end, *(row.word for row in common)]
    ended = counts.where(word == end).first()
    rest = (counts.where(~word.isin(named)).groupBy(word.bitwiseAND(0xFFFF).alias("ending"))
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") + 0.5).alias("weight")).orderBy(F.desc("n"), "ending").toPandas())
    endings, chosen = np.full(1 << 16, OTHER), rest["ending"].to_numpy(int)[:n_classes - 2 - n_words]
    endings[chosen] = n_words + 2 + np.arange(len(chosen))
    sizes = np.bincount(endings[rest["ending"].to_numpy(int)], rest["weight"].to_numpy(float), n_classes)
    sizes[1:len(named) + 1] = [ended.n + 0.5 if ended else 0.0, *(row.n + 0.5 for row in common)]
    order = np.argsort(named)
    return WordClasses(np.array(named, np.int64)[order], order + 1, endings, np.log10(sizes + 0.5))


@dataclass
class GatedNetwork:
    """A GRU over word classes: update and reset gates, a candidate state, class logits."""

    n_classes: int = 96
    hidden: int = 24
    seed: int = 5
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        random, n, h = np.random.default_rng(self.seed), self.n_classes, self.hidden
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        if not self.weights:
            self.weights = {"x": 0.3 * random.standard_normal((n, 3 * h)).astype(np.float32),
                            "gates": draw(h, 2 * h), "candidate": draw(h, h),
                            "bias": np.zeros(3 * h, np.float32), "out": draw(h, n), "out_bias": np.zeros(n, np.float32)}

    def step(self, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        w, h = self.weights, self.hidden
        inputs = w["x"].take(x, axis=0)
        inputs += w["bias"]
        gates = inputs[:, :2 * h] + state @ w["gates"]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        update, reset = gates[:, :h], gates[:, h:]
        candidate = np.tanh(inputs[:, 2 * h:] + (reset * state) @ w["candidate"])
        return state + update * (candidate - state), update, reset, candidate

    def logits(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class logits of states (rows x hidden), their exponentials and the sums of these."""
        out, bias = self.weights["out"], self.weights["out_bias"]
        logits = states @ out
        logits += bias
        # States lie between -1 and 1, so logits are rarely too large for their exponentials.
        if (np.abs(out).sum(0) + np.abs(bias)).max() > 80:
            logits -= logits.max(axis=1, keepdims=True)
        powers = np.exp(logits)
        return logits, powers, powers @ np.ones(self.n_classes, np.float32)

    def slopes(self, x: np.ndarray, y: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Gradients of the mean loss over one window (steps x texts), its last state and the loss."""
        w, h, steps = self.weights, self.hidden, []
        for now in x:
            new, update, reset, candidate = self.step(now, state)
            steps.append((state, update, reset, candidate, new))
            state = new
        states = np.concatenate([s[4] for s in steps])
        logits, error, sums = self.logits(states)
        rows, right = np.arange(y.size), y.ravel()
        loss = float((np.log(sums) - logits[rows, right]).mean())
        error /= sums[:, None]
        error[rows, right] -= 1
        error /= y.size
        found = {"out": states.T @ error, "out_bias": error.sum(0)}
        to_state, after, to_inputs = (error @ w["out"].T).reshape(*y.shape, h), 0, []
        back_gates, back_candidate = w["gates"].T.copy(), w["candidate"].T.copy()
        for (old, update, reset, candidate, _), outer in zip(steps[::-1], to_state[::-1]):
            after = after + outer
            inputs = np.empty((len(old), 3 * h), np.float32)
            inputs[:, 2 * h:] = after * update * (1 - candidate ** 2)
            through = inputs[:, 2 * h:] @ back_candidate
            inputs[:, :h] = after * (candidate - old) * update * (1 - update)
            inputs[:, h:2 * h] = through * old * reset * (1 - reset)
            to_inputs.append(inputs)
            after = after * (1 - update) + through * reset + inputs[:, :2 * h] @ back_gates
        inputs = np.concatenate(to_inputs[::-1])
        before = np.concatenate([s[0] for s in steps])
        found["gates"] = before.T @ inputs[:, :2 * h]
        found["candidate"] = (np.concatenate([s[2] for s in steps]) * before).T @ inputs[:, 2 * h:]
        found["bias"] = inputs.sum(0)
        chosen = (x.reshape(-1, 1) == np.arange(self.n_classes)).astype(np.float32)
        found["x"] = chosen.T @ inputs
        return found, state, loss

    def train(self, sequences: list[np.ndarray], passes: int = 1, window: int = 32, rate: float = 0.01) -> list[float]:
        """Adam over windows of parallel lanes; each lane reads on where its last window ended."""
        stream = np.concatenate([np.append(1, s) for s in sequences] or [np.empty(0, int)])
        if len(stream) < 2:
            return []
        lanes = min(max(len(stream) // 256, 1), 256)
        length = -(-len(stream) // lanes)
        lanes_of = np.resize(stream, length * lanes).reshape(lanes, length).T
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        state, at, losses = np.zeros((lanes, self.hidden), np.float32), 0, []
        updates = passes * -(-(length - 1) // window)
        for update in range(1, updates + 1):
            if at + 1 >= length:
                at, state = 0, np.zeros_like(state)
            x = lanes_of[at:at + window]
            y = lanes_of[at + 1:at + window + 1]
            slopes, state, loss = self.slopes(x[:len(y)], y, state)
            at += window
            losses.append(loss)
            size = np.sqrt(sum(float((g ** 2).sum()) for g in slopes.values()))
            pace = rate * min(1.0, 4 * (1 - update / (updates + 1)))
            for name, slope in slopes.items():
                slope = slope * min(1.0, 1.0 / (size + 1e-9))
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                self.weights[name] -= (pace * (first / (1 - 0.9 ** update))
                                       / (np.sqrt(second / (1 - 0.999 ** update)) + 1e-8)).astype(np.float32)
        return losses

    def score(self, sequences: list[np.ndarray], lanes: int = 256, window: int = 16) -> np.ndarray:
        """Sum of log10 class probabilities per sequence, each read to its end.

        Sequences of similar length run side by side; those that end drop out.
        """
        lengths = np.array([len(s) for s in sequences], int)
        order, totals = np.argsort(-lengths, kind="stable"), np.zeros(len(sequences))
        for first in range(0, len(order), lanes):
            chosen = order[first:first + lanes]
            state = np.zeros((len(chosen), self.hidden), np.float32)
            last = np.ones(len(chosen), int)
            for at in range(0, lengths[chosen[0]], window):
                n = int((lengths[chosen] > at).sum())
                y = np.zeros((min(window, lengths[chosen[0]] - at), n), int)
                for lane, index in enumerate(chosen[:n]):
                    part = sequences[index][at:at + window]
                    y[:len(part), lane] = part
                inside = at + np.arange(len(y))[:, None] < lengths[chosen[:n]]
                state, last, states = state[:n], last[:n], []
                for now in y:
                    state = self.step(last, state)[0]
                    states.append(state)
                    last = now
                logits, _, sums = self.logits(np.concatenate(states))
                picked = (logits[np.arange(y.size), y.ravel()] - np.log(sums)).reshape(y.shape)
                totals[chosen[:n]] += np.where(inside, picked, 0).sum(0, dtype=float)
        return totals / np.log(10)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all of ``texts`` (one string column), summed per batch before the shuffle."""
    bound_batches()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordKeys()
        for batch in batches:
            if len(batch):
                word, n = np.unique(np.concatenate([known.of_text(text) for text in batch.iloc[:, 0]]), return_counts=True)
                yield pd.DataFrame({"word": word, "n": n})

    return texts.mapInPandas(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def learn_in_tasks(texts: DataFrame, classes: WordClasses, network: GatedNetwork, passes: int, rate: float) -> GatedNetwork:
    """The mean of the networks that tasks get by training ``network`` on their texts, weighted by words read."""
    bound_batches()
    shared = texts.sparkSession.sparkContext.broadcast((classes, network))
    names = sorted(network.weights)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds, start = shared.value
        local, keys, read = GatedNetwork(weights={k: v.copy() for k, v in start.weights.items()}), WordKeys(), 0
        for batch in batches:
            found = [keys.of_text(text) for text in batch.iloc[:, 0]]
            local.train(kinds.of_texts(found), passes, rate=rate)
            read += sum(map(len, found))
        if read:
            flat = np.concatenate([local.weights[name].ravel() for name in names]).astype(float)
            yield pd.DataFrame({"place": np.arange(len(flat)), "total": flat * read, "words": float(read)})

    mean = (texts.mapInPandas(learn, "place bigint, total double, words double").groupBy("place")
            .agg((F.sum("total") / F.sum("words")).alias("mean")).toPandas().sort_values("place")["mean"].to_numpy(np.float32))
    if not len(mean):
        return network
    ends = np.cumsum([network.weights[name].size for name in names])[:-1]
    return GatedNetwork(weights={name: part.reshape(network.weights[name].shape)
                                 for name, part in zip(names, np.split(mean, ends))})


def fit_network(texts: DataFrame, classes: WordClasses, n_tokens: int, least_read: int = 1_600_000) -> GatedNetwork:
    """A network that has learned from every text: first from a sixteenth of them, then from three, then from the rest.

    Texts are read more than once, up to 20 times, only if all have fewer than ``least_read`` tokens.
    """
    network, passes = GatedNetwork(), min(max(least_read // max(n_tokens, 1), 1), 20)
    share = F.pmod(F.xxhash64("text"), F.lit(16))
    for first, last, rate in (0, 0, 0.01), (1, 3, 0.01), (4, 15, 0.005):
        network = learn_in_tasks(texts.where(share.between(first, last)), classes, network, passes, rate)
    return network


def score_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    common_words: int = 65_536) -> DataFrame:
    """One row per row of ``docs``: id, token counts, unigram and network log10 probabilities.

    The network, its word classes and the word counts are learned from all of
    ``training``. Counts of the ``common_words`` commonest words travel with the
    network, those of all other words are joined. ``base_score`` is the smoothed unigram probability of the same
    tokens. A null or empty text is one end token.
    """
    spark = docs.sparkSession
    train_text = training.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = write_parquet(word_counts(train_text), fresh_location(spark, "word-counts"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    classes = choose_classes(counts)
    network = fit_network(train_text, classes, total.n)
    common = counts.orderBy(F.desc("n"), "word").limit(common_words).toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((classes, network,
                                           common["word"].to_numpy(np.int64),
                                           np.log10(common["n"].to_numpy(float) + 0.5)))
    cached: list[WordKeys] = []

    def score(texts: list[str]) -> dict[str, list]:
        kinds, model, known, log_counts = shared.value
        if not cached:
            cached.append(WordKeys())
        found = [cached[0].of_text(text) for text in texts]
        sequences = kinds.of_texts(found)
        by_network = model.score(sequences) - [kinds.log_sizes[c].sum() for c in sequences]
        rows = {"n_tokens": [len(f) for f in found], "by_class": by_network, "common": [], "n_common": [], "rare": []}
        for f in found:
            place = np.minimum(np.searchsorted(known, f), max(len(known) - 1, 0))
            hit = known[place] == f if len(known) else np.zeros(len(f), bool)
            rows["common"].append(float(log_counts[place[hit]].sum()))
            rows["n_common"].append(int(hit.sum()))
            rows["rare"].append(f[~hit])
        return rows

    measure = text_function(score, "n_tokens bigint, by_class double, common double, n_common bigint, rare array<bigint>")
    scored = write_parquet(
        docs.select(F.col(id_col), F.monotonically_increasing_id().alias("row"), measure(F.col(text_col)).alias("m"))
        .select(id_col, "row", "m.*"), fresh_location(spark, "scored"))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum"), F.count("n").alias("n_rare")))
    logs = F.col("common") + F.coalesce("rare_sum", F.lit(0.0))
    mass = float(np.log10(total.n + 0.5 * (total.words + 1)))
    return scored.join(rare, "row", "left").select(
        id_col, "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * mass).alias("base_score"),
        (logs + F.col("by_class")).alias("score"))
