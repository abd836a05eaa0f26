"""Corpus toxicity scoring with a recurrent network trained on a bounded sample."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from hazeline.llm.arrays import RaggedArray
from hazeline.llm.batches import add_text_features, split_batches_by_size
from hazeline.llm.frames import bounded_sample
from hazeline.llm.minhash import MinHash
from hazeline.llm.toxicity_model import ToxicityModel, TrainingConfig, fit

SAMPLE_ROWS = 2000
SAMPLE_TEXT_BYTES = 16_000


def is_held_out(folds: int = 5) -> Column:
    """Flag one in `folds` doc_ids as holdout, by CRC-32 of the id string. Null ids yield null."""
    return crc32(col("doc_id").cast("string")) % folds == 0


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_text_bytes: int = SAMPLE_TEXT_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 0 or 1.

    At most `sample_rows` ids are sampled per label. Texts over `sample_text_bytes` are skipped, not
    truncated, which caps the sample at 64 MB by default. Near-duplicates are removed. Null ids and
    labels are ignored, and an id with conflicting labels is treated as toxic.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())

    def sample_class(label: bool) -> DataFrame:
        rows = doc_labels.filter(col("toxic") == label)
        return bounded_sample(
            rows, sample_rows, xxhash64("doc_id"), label_counts.get(label, 0)
        )

    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_class(True).union(sample_class(False))), "doc_id")
        .filter(octet_length("text") <= sample_text_bytes)
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .toArrow()
    )
    sample = _deduplicate_sample(sample.sort_by("doc_id"))
    prior_odds = label_counts.get(True, 0) / label_counts.get(False, 1)
    return fit(
        RaggedArray.from_arrow(sample["text"]),
        sample["toxic"].to_numpy(),
        config,
        prior_odds,
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and a `predicted` label: 1 if `score` >= 0.5, else 0.

    The score depends only on the row's full text. Null texts and texts without words score 0.
    """
    scored = add_text_features(docs, lambda texts: [model.score(texts)], "score double")
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Keep the first row for each label and minimum shingle hash.

    Duplicates of a toxic text would make all of its words look like evidence of toxicity.
    """
    first_row_by_key, offset = {}, 0
    for batch in split_batches_by_size(sample.to_batches(), "text"):
        shingle_sets = MinHash().shingle_sets(RaggedArray.from_arrow(batch["text"]))
        for i, label in enumerate(batch["toxic"].to_pylist()):
            first_row_by_key.setdefault(
                (label, shingle_sets[i][:1].tobytes()), offset + i
            )
        offset += len(batch)
    return sample.take(np.fromiter(first_row_by_key.values(), np.int64))
