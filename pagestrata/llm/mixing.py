"""Sample documents to match target token proportions across several dimensions at once.

Token counts are aggregated into cells, one per combination of dimension values. Iterative
proportional fitting (raking) then scales the cells' sampling probabilities to each marginal in turn
until they converge. Probabilities are capped at 1: a value with too few tokens for its target is
fully sampled, and later marginals make up the shortfall from the other values.
"""

import logging
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.functions.draws import DEFAULT_SEED, uniform_by_key
from pagestrata.llm.words import Texts, Words, chunk_slices
from pagestrata.operators.costly import ensure_min_partitions
from pagestrata.workspace import (
    scratch_folder,
    write_scratch_table,
    write_scratch_table_with_metrics,
)

# A marginal target is either a weight per value or an exponent applied to each value's token count
# to get its weight: 1 keeps the original distribution and 0 makes it uniform.
Target = Mapping[str | None, float] | float

TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.7}
KEEP_SHARE = 0.6
TOPICS = 8
MAX_SWEEPS = 200
TOLERANCE = 1e-6
# Up to this many cells are fitted on the driver and broadcast; larger tables are fitted with joins.
MAX_LOCAL_CELLS = 200_000
_CONTENT_WORD_BYTES = 6
# Prevents weight overflow when a value's target is unreachable.
_MAX_WEIGHT = 1e100

logger = logging.getLogger(__name__)


def text_profile(text: str, topics: int = TOPICS) -> Column:
    """Return a struct with the text's word count (``n_tokens``) and a coarse lexical ``topic``.

    Longer words are hashed into ``topics`` buckets, and the topic is the text's most frequent
    bucket (the lowest on ties). This is a fallback for when no topic classifier has been run.
    """

    def compute_profile(words: Words) -> pa.Array:
        word_counts = words.sizes()
        buckets = (words.hashes() % topics).astype(np.int64)
        flat_indices = (
            np.repeat(np.arange(len(word_counts)) * topics, word_counts) + buckets
        )
        content_indices = flat_indices[words.ends - words.starts >= _CONTENT_WORD_BYTES]
        topic_counts = np.bincount(
            content_indices, minlength=len(word_counts) * topics
        ).reshape(-1, topics)
        return pa.record_batch(
            {"n_tokens": word_counts, "topic": topic_counts.argmax(axis=1)}
        ).to_struct_array()

    @F.arrow_udf("n_tokens long, topic long")
    def profile_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_profile(Words.of(Texts.of(texts[chunk])))
                for chunk in chunk_slices(texts)
            ]
        )

    # Mark as nondeterministic so the optimiser does not inline the UDF into a filter and run it twice.
    return profile_udf.asNondeterministic()(text)


def _rake_locally(
    cells: DataFrame, targets: list[Target], token_budget: float
) -> DataFrame:
    table = cells.toArrow()
    cell_keys = table["cell"].to_pylist()
    order = sorted(range(len(cell_keys)), key=lambda i: repr(cell_keys[i]))
    table = table.take(np.array(order, np.int64))
    tokens = table["tokens"].to_numpy()
    marginals = []
    for dim_index, target in enumerate(targets):
        code_by_value: dict[str | None, int] = {}
        codes = np.array(
            [
                code_by_value.setdefault(cell_keys[i][dim_index], len(code_by_value))
                for i in order
            ]
        )
        if isinstance(target, Mapping):
            target_weights = np.array(
                [target.get(value, 0) for value in code_by_value], float
            )
        else:
            target_weights = np.bincount(codes, tokens) ** target
        marginals.append(
            (codes, token_budget * target_weights / (target_weights.sum() or 1))
        )
    weights = np.ones(len(tokens))
    for _ in range(MAX_SWEEPS):
        prev_probabilities = np.minimum(weights, 1)
        for codes, target_tokens in marginals:
            expected_tokens = np.bincount(codes, tokens * np.minimum(weights, 1))
            uncapped_tokens = np.bincount(codes, tokens * weights * (weights < 1))
            # Only cells with a probability below 1 can contribute more tokens.
            scalable_tokens = np.where(
                (target_tokens > expected_tokens) & (uncapped_tokens > 0),
                uncapped_tokens,
                expected_tokens,
            )
            factors = 1 + (target_tokens - expected_tokens) / np.where(
                scalable_tokens > 0, scalable_tokens, np.inf
            )
            weights = np.minimum(weights * factors[codes], _MAX_WEIGHT)
        if np.abs(np.minimum(weights, 1) - prev_probabilities).max() <= TOLERANCE:
            break
    else:
        logger.warning("the mixture did not settle in %d sweeps", MAX_SWEEPS)
    weights_table = pa.table({"cell": table["cell"], "weight": weights})
    return F.broadcast(cells.sparkSession.createDataFrame(weights_table))


def _compute_target_tokens(
    cells: DataFrame, place: int, target: Target, token_budget: float
) -> DataFrame:
    totals = cells.groupBy(F.col("cell")[place].alias("value")).agg(
        F.sum("tokens").alias("sum")
    )
    if isinstance(target, Mapping):
        non_null_targets = {
            value: float(weight)
            for value, weight in target.items()
            if value is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(non_null_targets)).cast("array<string>"),
            F.lit(list(non_null_targets.values())).cast("array<double>"),
        )
        mapped_weight = F.coalesce(F.try_element_at(weight_map, "value"), F.lit(0.0))
        target_weight = F.when(F.isnull("value"), float(target.get(None, 0))).otherwise(
            mapped_weight
        )
    else:
        target_weight = F.pow("sum", float(target))
    total_weight = totals.agg(F.sum(target_weight)).first()[0] or 1
    return totals.select(
        "value", (token_budget * target_weight / total_weight).alias("wanted")
    )


def _rake_by_joins(
    cells: DataFrame, targets: list[Target], token_budget: float, folder: str
) -> DataFrame:
    marginals = [
        write_scratch_table(
            _compute_target_tokens(cells, dim_index, target, token_budget), folder
        )
        for dim_index, target in enumerate(targets)
    ]
    probability = F.least("weight", F.lit(1.0))
    max_delta = F.max(F.abs(probability - F.col("before")))
    shortfall = F.sum("wanted") - F.sum("reached")
    scalable_tokens = F.coalesce(
        F.when(shortfall > 0, F.nullifzero(F.sum("free"))), F.sum("reached")
    )
    factor = 1 + F.zeroifnull(F.try_divide(shortfall, scalable_tokens))
    cells = cells.withColumn("weight", F.lit(1.0))
    for _ in range(MAX_SWEEPS):
        cells = cells.withColumn("before", probability)
        for dim_index, target_tokens in enumerate(marginals):
            value = F.col("cell")[dim_index]
            expected_tokens = probability * F.col("tokens")
            uncapped_tokens = F.when(F.col("weight") < 1, expected_tokens)
            factors = (
                cells.select(
                    value.alias("value"),
                    expected_tokens.alias("reached"),
                    uncapped_tokens.alias("free"),
                )
                .unionByName(target_tokens, allowMissingColumns=True)
                .groupBy("value")
                .agg(factor.alias("factor"))
            )
            # Materialise the factors before the join so Spark can split skewed partitions.
            scaled = cells.join(
                write_scratch_table(factors, folder), value.eqNullSafe(F.col("value"))
            )
            weight = F.least(F.col("weight") * F.col("factor"), F.lit(_MAX_WEIGHT))
            scaled = scaled.select("cell", "tokens", "before", weight.alias("weight"))
            cells, metrics = write_scratch_table_with_metrics(
                scaled, folder, most=max_delta
            )
        if metrics["most"] <= TOLERANCE:
            break
    else:
        logger.warning("the mixture did not settle in %d sweeps", MAX_SWEEPS)
    return write_scratch_table(cells.select("cell", "weight"))


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float = KEEP_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a sampling ``probability`` and a ``selected`` flag to each row.

    ``targets`` maps each dimension column to its marginal target, and ``keep_share`` is the
    fraction of total ``n_tokens`` to keep. Values are compared as strings. Null is a separate
    value, and values missing from a weight mapping are never selected.

    Rows with null or non-positive ``n_tokens`` have probability 0. The random draw depends only on
    the seed and ``doc_id``, so rows with the same ID (including null) get the same draw. All input
    columns are kept, but the two new ones overwrite any of the same name. Empty input returns an
    empty result.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError("mixing needs at least one margin and a share between 0 and 1")
    cell_key = F.array(*(docs[column].cast("string") for column in targets))
    has_tokens = docs["n_tokens"] > 0
    token_counts = docs.filter(has_tokens).select(
        cell_key.alias("cell"), docs["n_tokens"].cast("double")
    )
    with scratch_folder(docs.sparkSession) as folder:
        cells, metrics = write_scratch_table_with_metrics(
            token_counts.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")),
            folder,
            cells=F.count("*"),
            tokens=F.sum("tokens"),
        )
        if not metrics["cells"]:
            return docs.withColumns(
                {"probability": F.lit(0.0), "selected": F.lit(False)}
            )
        token_budget = keep_share * metrics["tokens"]
        if metrics["cells"] <= MAX_LOCAL_CELLS:
            cell_weights = _rake_locally(cells, list(targets.values()), token_budget)
        else:
            cell_weights = _rake_by_joins(
                cells, list(targets.values()), token_budget, folder
            )
    probability = F.when(
        has_tokens, F.least(cell_weights["weight"], F.lit(1.0))
    ).otherwise(0.0)
    return (
        docs.join(cell_weights, cell_key == cell_weights["cell"], "left")
        .withColumn("probability", probability)
        .drop(cell_weights["cell"], cell_weights["weight"])
        .withColumn(
            "selected", uniform_by_key("doc_id", "mixture", seed) < F.col("probability")
        )
    )


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    keep_share: float = KEEP_SHARE,
) -> DataFrame:
    """Sample raw documents by source, language and the topic and token count from ``text_profile``.

    The result has those four columns, ``doc_id``, the two columns added by ``sample_mixture`` and
    the full input row as ``document``. Texts that are null or have no words are never selected.
    """
    profiled = ensure_min_partitions(docs, "doc_id").select(
        F.struct("*").alias("document"),
        "doc_id",
        "source",
        "lang",
        text_profile("text").alias("p"),
    )
    return sample_mixture(profiled.select("*", "p.*").drop("p"), targets, keep_share)
