"""Mixing domains of text to target weights, with soft membership.

Documents may belong to several domains. A classifier trained on labelled rows reads
a text window by window; the mean of the windows' posteriors says which share of the
document's tokens belongs to each domain. Then every document gets a rate, how often
it is to be used, such that the expected tokens of each domain match the targets.

The rates solve a least-squares problem with a lower bound, by projected gradient
steps. A step only needs sums over all documents with one entry per pair of
domains, so each task adds up its own documents and the driver sees no others.
Steps are scaled by the domains' overlap, which makes a few of them enough.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.arrow import id_types, texts_of
from logweave.llm.ngrams import OTHER_WORD, class_counts, log_shares, trigrams
from logweave.llm.rows import text_mark, whole_row
from logweave.llm.token_counts import byte_bpe, tokenizer_path
from logweave.session import read_table, stored

WINDOW = 256
LOG = logging.getLogger(__name__)


def posteriors(text: str, log_likelihood: np.ndarray, log_prior: np.ndarray) -> np.ndarray:
    """Mean over the text's windows of each domain's posterior. log_likelihood: (features, domains)."""
    total, windows = np.zeros(len(log_prior)), 0
    for part in trigrams(text):
        starts = np.arange(0, len(part), WINDOW)
        logs = np.add.reduceat(log_likelihood[part], starts, axis=0) + log_prior
        shares = np.exp(logs - logs.max(axis=1, keepdims=True))
        total += (shares / shares.sum(axis=1, keepdims=True)).sum(axis=0)
        windows += len(starts)
    return total / windows if windows else np.exp(log_prior)


def soft_members(documents: DataFrame, labelled: DataFrame, drawn: np.ndarray, tokenizer: str) -> DataFrame:
    """doc_id, mark (a hash of the text), n_tokens and shares, the posterior of each domain.

    ``labelled`` has a bounded number of rows: doc_id, text and class, a domain's position.
    ``drawn`` is the share of each domain's labelled rows that are among them.
    """
    kind = id_types(documents, "doc_id")[0]
    counts = class_counts(labelled, len(drawn))
    log_likelihood = np.ascontiguousarray(log_shares(counts)[:, :OTHER_WORD].T)
    texts = (counts[:, :OTHER_WORD].sum(axis=1) + 1) / drawn
    log_prior = np.log(texts / texts.sum())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer)
        for batch in batches:
            texts = texts_of(batch)
            shares = np.array([posteriors(text, log_likelihood, log_prior) for text in texts])
            yield pa.record_batch({
                "doc_id": batch.column(0), "mark": batch.column(2), "n_tokens": bpe.counts(texts),
                "shares": pa.array(list(shares), pa.list_(pa.float64()))})

    return documents.select("doc_id", "text", text_mark().alias("mark")).mapInArrow(
        predict, f"doc_id {kind}, mark long, n_tokens long, shares array<double>")


def rates_after(steps: list[np.ndarray], shares: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rates after the given steps, starting at 1 and projected after each; which the last step left free."""
    rates, free = np.ones(len(shares)), np.ones(len(shares), bool)
    for step in steps:
        moved = rates + shares @ step
        rates, free = np.maximum(moved, least), moved >= least
    return rates, free


def shares_of(batch: pa.RecordBatch, domains: int) -> np.ndarray:
    return batch.column("shares").flatten().to_numpy().reshape(-1, domains)


def fit_steps(members: DataFrame, targets: np.ndarray, least: float, close: float = 1e-4,
              most_steps: int = 100) -> tuple[list[np.ndarray], float]:
    """Gradient steps after which expected domain tokens match ``targets`` as closely as can be.

    Also gives the share of all tokens by which they miss the targets.
    """
    size, steps, before = len(targets), [], np.inf

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            shares, tokens = shares_of(batch, size), batch.column("n_tokens").to_numpy()
            rates, free = rates_after(steps, shares, least)
            total[0] += (rates * tokens) @ shares
            total[1:] += (shares * (free * tokens)[:, None]).T @ shares
        yield pa.record_batch({"at": np.arange(total.size), "value": total.ravel()})

    while True:
        total = np.zeros((size + 1) * size)
        for at, value in (members.select("n_tokens", "shares").mapInArrow(sums, "at long, value double")
                          .groupBy("at").agg(F.sum("value")).collect()):  # a row per pair of domains
            total[at] = value
        total = total.reshape(size + 1, size)
        missing = targets - total[0]
        error = float(np.abs(missing).sum() / max(targets.sum(), 1))
        if error < close or error > 0.999 * before or len(steps) == most_steps:
            return steps, error
        before = error
        steps = [*steps, np.linalg.lstsq(total[1:], missing, rcond=1e-9)[0]]


def mix(documents: DataFrame, tokenizer: str, domain: str = "lang", weights: dict[str, float] | None = None,
        smoothing: float = 0.7, least: float | None = None, most_labels: int = 20_000) -> DataFrame:
    """One row per document: doc_id, mark, n_tokens, domains (name to posterior), rate, copies.

    The column ``domain`` names the domain of labelled rows; about ``most_labels`` of
    them at most train the classifier, as many of each domain where it has enough.
    ``weights`` are the domains' target shares of all tokens, each of a domain with
    labelled rows; by default each domain's share raised to ``smoothing``, which lifts
    small domains. The mixture is as large as it must be for the most plentiful domain
    to be used once. No document is used less than ``least`` times: by default once, or
    where ``weights`` are given, not at all, so that any weights can be met. How far the
    result is from them is logged, as a warning from a hundredth of all tokens on.

    copies is the rate rounded up or down at random, by a hash of id and text, so
    that its mean is the rate. Null and empty texts have no tokens and the average
    posteriors. Rows without a domain are classified like all others. Without any
    labelled row there is one domain, and every rate is 1.
    """
    known = documents.where(F.col(domain).isNotNull() & F.col("doc_id").isNotNull())
    known = known.select("doc_id", "text", F.col(domain).cast("string").alias("domain"),
                         F.xxhash64("doc_id", text_mark()).alias("order"))
    domains = known.groupBy("domain").agg(F.count(F.lit(1)).alias("rows"), F.min("order").alias("first"))
    domains = sorted(domains.collect())  # one row per domain
    names = [d.domain for d in domains] or ["all"]
    if missing := sorted(set(weights or ()) - {d.domain for d in domains}):
        raise ValueError(f"no labelled rows for the weights of {', '.join(missing)}")
    drawn = np.array([min(1.0, most_labels / len(names) / d.rows) for d in domains] or [1.0])
    # Hashes up to a domain's limit are drawn, its least one always.
    limits = [max(d.first, min(int(share * 2 ** 64), 2 ** 64 - 1) - 2 ** 63) for d, share in zip(domains, drawn)] or [0]
    place = F.array_position(F.array(*map(F.lit, names)), F.col("domain")).cast("int") - 1
    labelled = known.withColumn("class", place).where(
        F.col("order") <= F.get(F.array(*(F.lit(x).cast("long") for x in limits)), F.col("class")))
    members = stored(soft_members(documents, labelled.select("doc_id", "text", "class"), drawn, tokenizer), "members")
    available = members.agg(*(F.sum(F.col("n_tokens") * F.col("shares")[i]) for i in range(len(names)))).first()
    available = np.array([x or 0.0 for x in available])
    wanted = np.array([weights.get(n, 0.0) for n in names]) if weights else available ** smoothing
    wanted = wanted / (wanted.sum() or 1)
    used = wanted > 0
    targets = wanted * (available[used] / wanted[used]).max(initial=0)
    least = (0.0 if weights else 1.0) if least is None else least
    steps, error = fit_steps(members, targets, least)
    LOG.log(logging.WARNING if weights and error > 0.01 else logging.INFO, "the mixture misses its targets by %.2f%% of all tokens", 100 * error)
    kind = id_types(members, "doc_id")[0]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates, _ = rates_after(steps, shares_of(batch, len(names)), least)
            yield pa.record_batch([*batch.columns, pa.array(rates)], [*batch.schema.names, "rate"])

    uniform = F.pmod(F.xxhash64("doc_id", "mark", F.lit("copies")), F.lit(1 << 52)) / float(1 << 52)
    return members.mapInArrow(rate, f"doc_id {kind}, mark long, n_tokens long, shares array<double>, rate double").select(
        "doc_id", "mark", "n_tokens", F.map_from_arrays(F.array(*map(F.lit, names)), "shares").alias("domains"),
        "rate", F.floor(F.col("rate") + uniform).alias("copies"))


def mixed_documents(documents: DataFrame, tokenizer: str, **options) -> DataFrame:
    """The documents, each row as often as the mixture uses it, with all their columns."""
    copies = (mix(documents, tokenizer, **options).groupBy(F.col("doc_id").alias("mixed_id"), F.col("mark").alias("mixed_mark"))
              .agg(F.max("copies").alias("copies")).where("copies > 0"))
    rows = documents.select(whole_row(documents), F.col("doc_id").alias("id"), text_mark().alias("mark"))
    return (rows.join(copies, F.col("id").eqNullSafe(F.col("mixed_id")) & (F.col("mark") == F.col("mixed_mark")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document for a mixture in which small languages weigh more."""
    return mix(read_table(spark, folder, "documents"), tokenizer_path()).drop("mark")
