"""Keeping or blocking web addresses by rules, and by a character model where no rule fits.

Two Markov models of variable order give the likelihood of an address among the
accepted and among the rejected ones.  Each character is predicted from the
longest run of characters before it that is common enough to be in the model,
smoothed with the shorter ones.  An address passes if the difference of the two
log-likelihoods per character reaches a threshold, which is set on labelled
addresses that the models have not seen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5  # characters that a prediction looks back at most
# A run of characters is in the model if it makes up this share of all runs of its
# length, so no length has more than 65,536 of them, however many addresses there are.
LEAST_SHARE = 1 / 65_536
SMOOTHING = 4.0  # weight of the shorter context, in observations
HELD_OUT = 5  # one in so many labelled addresses sets the threshold instead of training
FLUSH = 500_000  # different runs that a task counts before it hands them on
STEPS = 1_000  # steps of the threshold per unit of log-likelihood
WIDEST = 20.0  # log-likelihood differences per character beyond this count as this
FIRST, LAST = "\x02", "\x03"  # stand before and after each address
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """(host, path) of an address; both empty if it is null or has no ``://``.

    The host is in small letters (A-Z only); user names and ports stay in it.
    """
    text = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(text, pattern, 1), CAPITALS, SMALL), F.regexp_extract(text, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host and the beginning of a path, such as ``example.com/en/``; it
    also fits all subdomains.
    """
    found = []
    for rule in sorted(set(rules), key=lambda rule: (-len(rule), rule)):
        domain, slash, start = rule.partition("/")
        own = (host == domain) | host.endswith(f".{domain}")
        found.append(F.when(own & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


class UrlModel:
    """The counts of both classes' runs of characters, and the threshold."""

    def __init__(self, rows: Iterable[tuple[str, int, int]], totals: tuple[int, int]) -> None:
        self.counts = {run: (accepted, rejected) for run, accepted, rejected in rows} | {"": totals}
        self.threshold = 0.0
        self.known: dict[str, float] = {}

    def _likelihoods(self, run: str) -> tuple[float, float]:
        """Probability in either class of the last character of ``run`` after the others."""
        lower = self._likelihoods(run[1:]) if len(run) > 1 else (1 / 256, 1 / 256)
        before, there = self.counts.get(run[:-1]), self.counts.get(run, (0, 0))
        if not before:
            return lower
        return tuple((n + SMOOTHING * p) / (of + SMOOTHING) for n, of, p in zip(there, before, lower))

    def score(self, text: str) -> float:
        """Log-likelihood among the accepted minus that among the rejected, per character."""
        marked, total = f"{FIRST}{text}{LAST}", 0.0
        for end in range(2, len(marked) + 1):
            run = marked[max(0, end - ORDER - 1):end]
            value = self.known.get(run)
            if value is None:
                accepted, rejected = self._likelihoods(run)
                if len(self.known) >= FLUSH:
                    self.known.clear()
                value = self.known[run] = math.log(accepted / rejected)
            total += value
        return total / (len(marked) - 1)


def _run_counts(labelled: DataFrame) -> DataFrame:
    """How often each run of up to ORDER + 1 characters occurs among accepted and rejected texts."""
    def count(batches):
        import pyarrow as pa

        def rows():
            runs = sorted(counts[0].keys() | counts[1].keys())
            made = pa.record_batch([pa.array(runs, pa.string()), *(pa.array([c[r] for r in runs], pa.int64()) for c in counts)],
                                   ["run", "accepted", "rejected"])
            for c in counts:
                c.clear()
            return made

        counts = Counter(), Counter()
        for batch in batches:
            for text, accepted in zip(batch["text"].to_pylist(), batch["accepted"].to_pylist()):
                marked, own = f"{FIRST}{text}{LAST}", counts[0 if accepted else 1]
                for size in range(1, ORDER + 2):
                    own.update(marked[i:i + size] for i in range(len(marked) - size + 1))
                if sum(map(len, counts)) > FLUSH:
                    yield rows()
        yield rows()

    return (labelled.mapInArrow(count, "run string, accepted long, rejected long")
            .groupBy("run").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))


def _scores(texts: DataFrame, model: UrlModel, *keep: str) -> DataFrame:
    """``keep`` columns and the ``score`` of each ``text``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)  # its size is bounded by LEAST_SHARE

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            values = [shared.value.score(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch([*(batch[k] for k in keep), pa.array(values, pa.float64())], [*keep, "score"])

    kept = [f for f in texts.schema.fields if f.name in keep]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sorted(kept, key=lambda f: keep.index(f.name)))
    return texts.select("text", *keep).mapInArrow(score, f"{fields}, score double")


def fit_url_model(labelled: DataFrame) -> UrlModel | None:
    """Count all texts of ``labelled`` (``text``, ``accepted`` boolean) but one in HELD_OUT, which set the threshold.

    The threshold is the one with the best mean share of accepted texts let through
    and rejected ones held back.  Rows with a null are left out.  None if either
    class has no text to count.
    """
    rows = labelled.select("text", "accepted").where("text IS NOT NULL AND accepted IS NOT NULL")
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    runs = _run_counts(rows.where(~held_out)).checkpoint()
    totals = runs.where((F.char_length("run") == 1) & (F.col("run") != FIRST)).agg(
        F.coalesce(F.sum("accepted"), F.lit(0)), F.coalesce(F.sum("rejected"), F.lit(0))).first()
    if not all(totals):
        return None
    model = UrlModel(map(tuple, runs.where(F.col("accepted") + F.col("rejected") >= sum(totals) * LEAST_SHARE).collect()),
                     tuple(totals))
    step = F.round(F.greatest(F.least("score", F.lit(WIDEST)), F.lit(-WIDEST)) * STEPS).cast("long")
    seen = (_scores(rows.where(held_out), model, "accepted").groupBy(step.alias("step"))
            .agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
            .orderBy("step").collect())
    accepted, rejected = sum(r["accepted"] for r in seen), sum(r["rejected"] for r in seen)
    best, lost, caught = 1.0, 0, 0  # at first everything passes
    if accepted and rejected:
        model.threshold = -WIDEST - 1
        for row, after in zip(seen, [*seen[1:], None]):
            lost, caught = lost + row["accepted"], caught + row["rejected"]
            value = 1 - lost / accepted + caught / rejected
            if value > best:
                best = value
                model.threshold = (row["step"] + after["step"]) / 2 / STEPS if after else WIDEST + 1
    return model


def filter_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str],
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every address by the longest rule that fits, else by models of the addresses with a rule.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, the
    ``rule`` (null if none fits), the ``verdict`` (``allow`` or ``block``) and the
    models' ``score`` of host and path.  A null address, or one without ``://``, has an
    empty host and path and is judged like any other.  If no address is allowed or
    none is blocked by a rule, there is nothing to learn from: the score is null
    and addresses without a rule are allowed.
    """
    host, path = url_parts(url_col)
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rows = rows.select("*", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]).alias("rule"),
                       F.concat("host", "path").alias("text"))
    by_rule = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*allow))
    model = fit_url_model(rows.select("text", by_rule.alias("accepted")))
    scored = (_scores(rows, model, "page_id", "host", "path", "rule") if model
              else rows.drop("text").withColumn("score", F.lit(None).cast("double")))
    passes = F.coalesce(by_rule, F.col("score") >= (model.threshold if model else 0.0), F.lit(True))
    return scored.select("page_id", "host", "path", "rule", F.when(passes, "allow").otherwise("block").alias("verdict"), "score")
