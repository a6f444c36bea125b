"""Quality rules judged together with the host a document comes from.

Every document is measured by plain text rules. Failures are summed by host,
each host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to the hosts themselves, and the verdict goes back to the
documents: hosts with a high shrunk rate must pass every rule, others may fail
one. A host with three bad pages is therefore not condemned like one with
three thousand.

Defined results: a null or empty text has no words and fails; documents
without a host form one host of their own; repeated rows are measured one by
one; an empty table gives an empty result.

Everything runs on DataFrame functions. The text is read once for the host
table and once for the documents that use it, so no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import NOT_BLANK, all_of, free_name, let, stored, words_of

NOT_SYMBOLS = "[^#*$%&|<>]+"
POSITION_BITS = 28


@dataclass(frozen=True)
class Rules:
    min_words: int = 50
    max_repeated_pct: int = 50
    max_symbol_pct: int = 10
    max_dup_line_pct: int = 30
    min_word_chars: float = 2.0
    max_word_chars: float = 15.0
    max_host_rate: float = 0.5


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Sorting (high bits of the window's hash, position) puts equal windows side
    by side; neighbours whose hash bits agree are then compared word by word.
    """
    low = F.lit((1 << POSITION_BITS) - 1)
    at = lambda tag: tag.bitwiseAND(low).cast("int")
    bits = lambda tag: F.shiftrightunsigned(tag, POSITION_BITS)

    def repeated(tags: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return all_of([F.get(words, at(a) + k) == F.get(words, at(b) + k) for k in range(3)])

        def twin(tag: Column, i: Column, step: int) -> Column:
            # Another window may share the sorted bits, so look one place further too.
            near, far = F.get(tags, i + step), F.get(tags, i + 2 * step)
            return F.coalesce((bits(near) == bits(tag)) & (
                same(tag, near) | F.coalesce((bits(far) == bits(tag)) & same(tag, far), F.lit(False))), F.lit(False))

        return F.sort_array(F.transform(F.filter(tags, lambda t, i: twin(t, i, 1) | twin(t, i, -1)), at))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i))
    return let(let(F.sort_array(windows), repeated), covered)


def measures(text: Column) -> Column:
    """Struct of rule figures of one text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK))
    return F.struct(
        let(words_of(text), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _repeated_words(words).alias("n_repeat_words"))).alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, NOT_BLANK + "+", ""))).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"))


def measured(docs: DataFrame, rules: Rules, text: str, into: str) -> DataFrame:
    """``docs`` with struct column ``into``: the figures, ``base_failed`` and ``n_failed`` of lesser rules."""
    raw = free_name(docs, "raw_figures")
    m = F.col(raw)
    n_words = m["words"]["n_words"]
    base = (n_words < rules.min_words) | (
        100 * m["words"]["n_repeat_words"] > rules.max_repeated_pct * n_words)
    lesser = [100 * m["n_symbols"] > rules.max_symbol_pct * m["word_chars"],
              100 * m["n_dup_lines"] > rules.max_dup_line_pct * m["n_lines"],
              (m["word_chars"] < rules.min_word_chars * n_words)
              | (m["word_chars"] > rules.max_word_chars * n_words)]
    failed = sum((rule.cast("int") for rule in lesser), F.lit(0))
    return docs.withColumn(raw, measures(F.col(text))).withColumn(into, F.struct(
        n_words.alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["words"]["n_repeat_words"].alias("n_repeat_words"),
        base.alias("base_failed"), failed.alias("n_failed"))).drop(raw)


def host_verdicts(judged: DataFrame, rules: Rules) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``host_bad``.

    ``judged`` has columns host, base_failed and n_failed. The beta prior has
    the mean and variance of the hosts' own rates (method of moments).
    """
    bad = (F.col("base_failed") | (F.col("n_failed") > 0)).cast("long")
    hosts = judged.groupBy("host").agg(F.count("*").alias("host_docs"), F.sum(bad).alias("host_failures"))
    rate = F.col("host_failures") / F.col("host_docs")
    # Two numbers over all hosts.
    mean, variance = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    mean = min(max(mean or 0.0, 1e-3), 1 - 1e-3)
    strength = max(mean * (1 - mean) / max(variance or 0.0, 1e-6) - 1, 1.0)
    shrunk = (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_bad", shrunk > rules.max_host_rate)


def judge(judged: DataFrame, hosts: DataFrame, rules: Rules) -> DataFrame:
    """``judged`` rows with their host's verdict and ``kept``."""
    named = hosts.withColumnRenamed("host", "host_")
    return (judged.join(named, judged["host"].eqNullSafe(named["host_"]), "left").drop("host_")
            .withColumn("kept", ~F.col("base_failed") & (
                F.col("n_failed") <= F.when(F.col("host_bad"), 0).otherwise(1))))


def quality_report(docs: DataFrame, rules: Rules = Rules(), doc_id: str = "doc_id",
                   text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: its id, host, rule figures, host figures and ``kept``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    figures = stored(measured(rows, rules, "text", "m").select("doc_id", "host", "m.*"), "quality")
    return judge(figures, host_verdicts(figures, rules), rules)


def keep_good_documents(docs: DataFrame, rules: Rules = Rules(),
                        text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    m, h = free_name(docs, "failed_rules"), free_name(docs, "host_of_verdict")
    # Texts that fail a base rule are out whatever their host's verdict.
    failed = F.when(F.col(f"{m}.base_failed"), 99).otherwise(F.col(f"{m}.n_failed"))
    judged = stored(measured(docs, rules, text, m).withColumn(m, failed), "judged")
    hosts = host_verdicts(judged.select(F.col(host).alias("host"), (F.col(m) == 99).alias("base_failed"), F.col(m).alias("n_failed")),
                          rules).select(F.col("host").alias(h), F.when(F.col("host_bad"), 0).otherwise(1).alias(f"{h}_limit"))
    return (judged.join(hosts, F.col(host).eqNullSafe(F.col(h))).filter(F.col(m) <= F.col(f"{h}_limit"))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
