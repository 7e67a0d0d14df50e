"""NumPy utilities for processing text in size-bounded blocks."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum block size. A text larger than BLOCK_BYTES gets a block of its own.
BLOCK_BYTES = 2**20
BLOCK_ROWS = 512

# Number of tasks that merge partial sums before they are collected to the driver.
_MERGE_TASKS = 4

_UINT64_MASK = 2**64 - 1

Kernel = Callable[[pa.RecordBatch], Sequence]


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches with a ``text`` column into size-bounded blocks."""
    for batch in batches:
        offsets = np.r_[0, np.cumsum(pc.binary_length(batch["text"]).to_numpy())]
        start = 0
        while start < len(batch):
            max_rows = (
                np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")
                - 1
                - start
            )
            num_rows = min(max(int(max_rows), 1), BLOCK_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows


def annotate(
    df: DataFrame, schema: str, make_kernel: Callable[[], Kernel], **inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``, computed block by block from ``text`` and other ``inputs``.

    Each task calls ``make_kernel`` once. Only ``inputs`` are serialized to the Python workers.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @F.arrow_udf(result_type)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for block in text_blocks(map(pa.RecordBatch.from_struct_array, batches)):
            columns = zip(kernel(block), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in columns]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so a filter on its output does not evaluate it a second time.
    udf = run_kernel.asNondeterministic()
    result_col = temp_column_name()
    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    output_cols = {name: F.col(result_col)[name] for name in result_type.names}
    return (
        df.withColumn(result_col, udf(input_struct))
        .withColumns(output_cols)
        .drop(result_col)
    )


def sum_over_batches(
    df: DataFrame, sum_batch: Callable[[pa.RecordBatch], np.ndarray], *shape: int
) -> np.ndarray:
    """Sum ``sum_batch(batch)``, an array of the given shape, over all record batches of ``df``."""

    def make_reducer(batch_fn: Callable[[pa.RecordBatch], np.ndarray]) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(map(batch_fn, batches), np.zeros(shape))
            if total.any():
                yield pa.record_batch({"total": [total.tobytes()]})

        return sum_partition

    def merge_sums(totals: pa.RecordBatch | pa.Table) -> np.ndarray:
        partials = (
            np.frombuffer(value.as_buffer()).reshape(shape) for value in totals["total"]
        )
        return sum(partials, np.zeros(shape))

    partials_df = df.mapInArrow(make_reducer(sum_batch), "total binary").repartition(
        _MERGE_TASKS
    )
    return merge_sums(
        partials_df.mapInArrow(make_reducer(merge_sums), "total binary").toArrow()
    )


def splitmix64(value):
    """Apply the SplitMix64 finalizer to a Python integer or a uint64 array."""
    value = ((value ^ (value >> 30)) * 0xBF58476D1CE4E5B9) & _UINT64_MASK
    value = ((value ^ (value >> 27)) * 0x94D049BB133111EB) & _UINT64_MASK
    return value ^ (value >> 31)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and each text's offset, followed by the total length."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, np.cumsum([0, *map(len, texts)])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase and split on whitespace, returning the words in order and their text indices."""
    words_per_text = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = words_per_text.flatten()
    is_word = pc.not_equal(words, "")
    text_ids = pc.list_parent_indices(words_per_text).filter(is_word).to_numpy()
    return words.filter(is_word).dictionary_encode(), text_ids


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Compute a 64-bit hash for each word returned by ``split_words``."""
    vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    return hashes[words.indices.to_numpy()]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
