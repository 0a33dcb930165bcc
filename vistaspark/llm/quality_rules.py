"""Quality rules kept as a ledger: measure each text once, keep one failure bit per rule.

A policy is a named set of rules, stored as a bit mask. Applying another policy, or asking
what each rule costs, needs only the ledger's bits and never the texts again.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.llm.frames import map_batches, read, texts
from vistaspark.llm.words import SPACE, find_words, runs
from vistaspark.sources.shipping import ship_package
from vistaspark.sources.tables import bound_batches

WINDOW = 8
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_same_as_previous", "n_upper", "n_lower", "n_exclamations",
)

# Each rule is a SQL condition over the measures that holds for a text that fails it.
# Its position is its bit in the ledger, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "exclamations": "10 * n_exclamations > 3 * n_words",
    "capitals": "10 * n_upper > 6 * (n_upper + n_lower)",
    "repeated_lines": "10 * n_dup_lines > 5 * n_lines",
    "repeated_neighbours": "10 * n_same_as_previous > 2 * n_words",
}

# Versioned policies. A version never changes once used; a new one is added instead.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def measure_texts(column: pa.Array) -> np.ndarray:
    """All measures of each text, one row for each of ``MEASURES``."""
    words = find_words(column)
    windows = runs(words.hashes, WINDOW)
    out = np.zeros((len(MEASURES), len(words)), np.int64)
    for i in range(len(words)):
        a, b = words.first[i], words.first[i + 1]
        if a == b:
            continue
        data = words.data[words.bounds[i] : words.bounds[i + 1]]
        count = np.bincount(data, minlength=256)
        lines = data.tobytes().split(b"\n")
        filled = [x for x in lines if x.strip(b" \t\v\f\r")] if len(lines) > 1 else lines
        hashes = words.hashes[a:b]
        out[:, i] = (
            b - a,
            len(data) - count[0x80:0xC0].sum() - count[SPACE].sum(),
            count[SYMBOLS].sum(),
            len(filled) - len(set(filled)),
            _covered(windows[a : max(a, b - WINDOW + 1)], b - a),
            len(filled),
            np.count_nonzero(hashes[1:] == hashes[:-1]),
            count[65:91].sum(),
            count[97:123].sum(),
            count[33],
        )
    return out


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    measured = [pa.array(x) for x in measure_texts(batch.column("text"))]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *measured], names=["doc_id", *MEASURES])


def _covered(windows: np.ndarray, n_words: int) -> int:
    """Words inside windows that occur twice or more."""
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edge = np.zeros(n_words + 1, np.int64)
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    edge[at] += 1
    edge[at + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every measure of every text, and ``failed``: a bit for each rule that the text fails.

    One row per input row, repeated ids included. A null text counts as empty: all measures
    are 0 and only ``too_few_words`` fails. Other columns of the input are ignored.
    """
    measured = map_batches(
        texts(docs, id_col, text_col), _measure, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES)
    )
    bits = " + ".join(f"IF({rule}, {1 << k}L, 0L)" for k, rule in enumerate(RULES.values()))
    return measured.withColumn("failed", F.expr(bits))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: whether a text passes all rules of a policy."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0)


def ablations(ledger: DataFrame) -> DataFrame:
    """For each policy and each of its rules: texts that fail it, and texts that only it rejects.

    The second count is what the policy would keep more of without the rule. Texts are first
    counted per bit pattern, of which there are few, so the size of the ledger hardly matters.
    """
    patterns = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    names = list(RULES)
    rows = [(p, r, mask(rules), 1 << names.index(r)) for p, rules in POLICIES.items() for r in rules]
    sums = [
        F.struct(
            F.lit(p).alias("policy"),
            F.lit(r).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(bit)) != 0, F.col("n"))), F.lit(0)).alias("failing"),
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(all_bits)) == bit, F.col("n"))), F.lit(0)).alias(
                "rejected_by_it_alone"
            ),
        )
        for p, r, all_bits, bit in rows
    ]
    return patterns.agg(F.array(*sums).alias("rows")).select(F.inline("rows"))


def documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents under the newest policy, with the verdict of the base policy."""
    ledger = apply_policy(rule_ledger(read(spark, data_dir, "documents")), "v1")
    return ledger.select(
        "doc_id",
        *MEASURES[:5],
        (F.col("failed").bitwiseAND(F.lit(mask(POLICIES["base"]))) != 0).alias("base_failed"),
        "kept",
        "failed",
        *MEASURES[5:],
    )


def keep_passing(docs: DataFrame, policy: str, text_col: str = "text") -> DataFrame:
    """The documents that pass all rules of a policy, with all their columns and unchanged."""
    ship_package(docs.sparkSession)
    bound_batches(docs.sparkSession)

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measures(column: pa.Array) -> pa.Array:
        columns = measure_texts(column)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))

    rules = F.lit(True)
    for rule in POLICIES[policy]:
        condition = re.sub(r"n_\w+", r"measured.\g<0>", RULES[rule])
        rules = rules & ~F.expr(condition)
    packed = docs.select(F.struct("*").alias("row"), measures(F.col(text_col)).alias("measured"))
    return packed.where(rules).select("row.*")
