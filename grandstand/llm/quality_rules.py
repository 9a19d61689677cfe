"""Quality rules, applied as a short-circuit cascade.

Each rule's cost and rejection rate are measured on a sample. Rules then run in descending order of
rejections per unit of cost, and evaluation stops at the first rule that rejects a document. The
order affects the filter's cost, never which documents it keeps. No Python runs on executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.llm.columns import document_text, extract_words
from grandstand.llm.text_measures import TextMeasures, measure_text

SAMPLE_ROWS = 2000

Rules = Mapping[str, Column]

_WORDS_COLUMN = f"words_{uuid4().hex}"


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    name: str
    rejected: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected / max(self.nanoseconds, 1.0)


def base_rules(counts: TextMeasures) -> dict[str, Column]:
    """Return rules that reject documents too short or too repetitive to train on."""
    return {
        "too_few_words": counts.n_words < 20,
        "repeated_passages": 100 * counts.n_repeat_words > 30 * counts.n_words,
    }


def standard_rules(counts: TextMeasures) -> dict[str, Column]:
    """Return the base rules plus rules that reject non-prose documents."""
    return base_rules(counts) | {
        "many_symbols": 10 * counts.n_symbols > counts.n_words,
        "repeated_lines": 100 * counts.n_dup_lines > 45 * counts.n_lines,
        "stuttering": 100 * counts.n_echoed_words > 40 * counts.n_words,
        "few_letters": 2 * counts.n_non_letters > counts.word_chars,
        "mostly_capitals": 2 * counts.n_capitals > counts.word_chars,
        "short_words": counts.word_chars < 2 * counts.n_words,
        "long_words": counts.word_chars > 15 * counts.n_words,
    }


def sample_documents(
    documents: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of approximately `sample_rows` documents."""
    return documents.sample(min(1.0, sample_rows / max(documents.count(), 1)), seed)


def estimate_rules(sample: DataFrame, rules: Rules) -> list[RuleEstimate]:
    """Profile every rule on every sampled row and sort by rejection rate per cost, descending.

    Rules are timed by reading the executor's clock between them on each row. Rates are smoothed
    by adding half a rejection, so rules that reject nothing are ordered by cost.
    """
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    measurements = [nano_time]
    for condition in rules.values():
        measurements += [F.coalesce(condition.cast("long"), F.lit(0)), nano_time]
    trials = sample.select(F.array(*measurements).alias("trial"))
    trial = F.col("trial")
    agg_exprs = [
        F.struct(
            (F.coalesce(F.sum(trial[i + 1]), F.lit(0)) + 0.5) / (F.count("*") + 1),
            F.coalesce(F.avg(trial[i + 2] - trial[i]), F.lit(0.0)),
        )
        for i in range(0, 2 * len(rules), 2)
    ]
    rule_stats = trials.agg(*agg_exprs).first() if rules else []
    estimates = [RuleEstimate(name, *row) for name, row in zip(rules, rule_stats)]
    return sorted(estimates, key=lambda estimate: -estimate.rejection_per_cost)


def build_rule_cascade(rules: Rules, order: Sequence[RuleEstimate]) -> Column:
    """Return the name of the first rejecting rule in `order`, or null. Later rules are skipped."""
    rejection_reasons = [
        F.when(rules[estimate.name], estimate.name) for estimate in order
    ]
    return F.coalesce(*rejection_reasons, F.lit(None).cast("string"))


def evaluate_quality(
    documents: DataFrame, rules: Rules | None = None, sample: DataFrame | None = None
) -> DataFrame:
    """Add a `rejected_by` column naming a rule that rejects the document, or null if none does.

    `rules` maps names to conditions on the documents' columns and defaults to the standard rules
    on `text`. A null condition does not reject. If several rules would reject a document, the one
    reported depends on the order estimated from `sample`, which defaults to
    `sample_documents(documents)`. Spark samples after computing all columns, so if some are
    expensive, pass a sample drawn before they are added.

    Null or empty text is rejected for too few words, and long text is measured in full. Rows are
    evaluated independently, regardless of ids or duplicates. An existing `rejected_by` column is
    replaced, and empty input produces empty output.
    """
    prepared, rejected_by = _fit_rule_cascade(documents, rules, sample)
    return prepared.withColumn("rejected_by", rejected_by).drop(_WORDS_COLUMN)


def filter_quality(
    documents: DataFrame, rules: Rules | None = None, sample: DataFrame | None = None
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with their columns unchanged."""
    prepared, rejected_by = _fit_rule_cascade(documents, rules, sample)
    return prepared.filter(rejected_by.isNull()).drop(_WORDS_COLUMN)


def _fit_rule_cascade(
    documents: DataFrame, rules: Rules | None, sample: DataFrame | None
) -> tuple[DataFrame, Column]:
    """Return the documents with any helper column the rules need, and the cascade expression."""
    sample = sample_documents(documents) if sample is None else sample
    if rules is None:
        # Using a generator makes Spark split the words once instead of again inside every rule.
        words = F.explode_outer(F.array(extract_words(document_text())))
        documents = documents.withColumn(_WORDS_COLUMN, words)
        sample = sample.withColumn(_WORDS_COLUMN, words)
        rules = standard_rules(measure_text(document_text(), F.col(_WORDS_COLUMN)))
    return documents, build_rule_cascade(rules, estimate_rules(sample, rules))
