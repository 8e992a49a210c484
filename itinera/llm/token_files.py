"""Store token ids as Arrow stream files that a training loop can memory-map for zero-copy access.

A folder holds one file per range of documents, and a Parquet table ``manifest`` that lists the files in order.
Each row of a file is one training sequence:

``input_ids``
    A fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary needs them. Documents are packed back to back
    and may span rows. Only the last row of a file is padded.
``attention_mask``, ``end_mask``
    Fixed-size boolean lists: whether a position holds a token, and whether that token ends a document.
``doc_ids``
    The documents that end in the row.

Each task attempt writes its own file. A file is committed only once it is listed in the manifest, which is written last.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from itinera.llm.arrays import WorkerLocal, build_binary_array, rebatch_by_bytes
from itinera.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts
from itinera.llm.fragments import BATCH_BYTES, FragmentEncoder, read_tokenizer_model
from itinera.scale.ordering import with_running_total
from itinera.session import shuffle_partitions
from itinera.sources.storage import to_arrow_uri, overwrite_writer, stage

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# A text may be split into fragments before any of these characters.
_BOUNDARY_CHARS = " \n.,"
_SEPARATOR, _WORDS_PER_CALL = " ~", 200
_MANIFEST_SCHEMA = (
    "shard bigint, file string, n_documents bigint, n_sequences bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, ids binary"


@dataclass(frozen=True)
class _SequenceLayout:
    length: int
    end_id: int
    id_type: type[np.unsignedinteger]

    def batch(
        self, ids: np.ndarray, end_positions: np.ndarray, doc_ids: pa.Array
    ) -> pa.RecordBatch:
        """Pack ids into fixed-length sequences. The documents in ``doc_ids`` end at ``end_positions``."""
        padded_size = len(ids) + -len(ids) % self.length
        is_end = np.zeros(padded_size, bool)
        is_end[end_positions] = True
        flat_columns = {
            "input_ids": np.pad(ids, (0, padded_size - len(ids))),
            "attention_mask": np.pad(
                np.ones(len(ids), bool), (0, padded_size - len(ids))
            ),
            "end_mask": is_end,
        }
        columns = {
            name: pa.FixedSizeListArray.from_arrays(values, self.length)
            for name, values in flat_columns.items()
        }
        doc_id_offsets = np.searchsorted(
            end_positions, np.arange(0, padded_size + 1, self.length)
        ).astype(np.int32)
        return pa.record_batch(
            columns | {"doc_ids": pa.ListArray.from_arrays(doc_id_offsets, doc_ids)}
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str = DEFAULT_TOKENIZER,
    sequence_length: int = 2048,
) -> DataFrame:
    """Encode all documents with a ``tokenizers`` file, write them sorted by id, and return the manifest.

    The only special token added is ``end_id`` after each document, so a null or empty text encodes to just that id.
    Null ids sort last, and duplicate rows are all written. The manifest lists each ``file`` with its document,
    sequence and token counts, and its corpus-wide offset ``first_token``. Any existing manifest is overwritten.
    """
    spark = docs.sparkSession
    model = read_tokenizer_model(tokenizer)
    max_id = max(end_id, *Tokenizer.from_buffer(model).get_vocab().values())
    layout = _SequenceLayout(
        sequence_length, end_id, np.uint16 if max_id < 2**16 else np.uint32
    )
    write_partition = partial(
        _write_file,
        to_arrow_uri(spark, folder),
        layout,
        WorkerLocal(spark, word_encoder, model),
    )
    files = stage(
        select_keyed_texts(docs)
        .repartitionByRange(*DOC_KEY_COLUMNS)
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    manifest = with_running_total(files, ["shard"], "n_tokens", "first_token")
    manifest = manifest.withColumn("first_token", col("first_token") - col("n_tokens"))
    overwrite_writer(manifest).parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest that lists a folder's token files."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, first_token bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide token offset ``start``, and ``ids`` as little-endian 32-bit integers."""
    files = read_manifest(spark, folder).repartitionById(
        shuffle_partitions(spark), col("shard").cast("int")
    )
    return files.mapInArrow(
        partial(_read_files, to_arrow_uri(spark, folder)), _DOCUMENT_SCHEMA
    )


def memory_map_token_file(path: str) -> pa.Table:
    """Memory-map a local token file as a table of sequences, so any row can be read without loading the rest."""
    return pa.ipc.open_stream(pa.memory_map(path)).read_all()


def word_encoder(model: bytes) -> FragmentEncoder:
    """Build an encoder from a ``tokenizers`` file, with special tokens, truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    boundary_mask = _build_word_boundary_mask(tokenizer)

    def encode_text(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    separator_ids = encode_text(_SEPARATOR)
    safe_first_chars = {
        char
        for char in _BOUNDARY_CHARS
        if len(separator_ids) == 1 and boundary_mask[ord(_SEPARATOR[-1]), ord(char)]
    }
    is_safe_last_byte = boundary_mask[:, ord(_SEPARATOR[0])].tolist()

    def encode(fragments: list[str]) -> Iterator[bytes]:
        """Encode words in batches and split the ids afterwards, since per-call overhead exceeds the cost of a word."""
        words = [
            text
            for text in fragments
            if text[0] in safe_first_chars and is_safe_last_byte[text.encode()[-1]]
        ]
        ids_by_word = {}
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = encode_text(_SEPARATOR.join([*batch, ""]))
            ends = np.flatnonzero(ids == separator_ids)
            if len(ends) == len(batch):
                encoded_words = build_binary_array(
                    np.delete(ids, ends),
                    np.append(0, ends - np.arange(len(ends))) * ids.itemsize,
                )
                ids_by_word.update(
                    zip(batch, encoded_words.to_numpy(zero_copy_only=False))
                )
        return (
            ids_by_word.get(text) or encode_text(text).tobytes() for text in fragments
        )

    return FragmentEncoder(boundary_mask, encode)


def _build_word_boundary_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the (previous byte, boundary character) pairs between which the tokenizer always splits."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    boundary_mask = np.zeros((256, 256), bool)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        token.rstrip or set(token.content) & set(_BOUNDARY_CHARS)
        for token in added_tokens
    ):
        return boundary_mask
    # A non-ASCII last byte can belong to a letter, a combining mark, a digit, a symbol or whitespace.
    byte_classes = [
        ([ord(last_char)], [last_char])
        for last_char in string.ascii_letters + string.digits + string.punctuation
    ]
    byte_classes.append(
        (
            range(0x80, 0xC0),
            ["é", "語", "\N{COMBINING TILDE}", "٣", "…", "\N{NO-BREAK SPACE}"],
        )
    )
    for last_bytes, examples in byte_classes:
        for char in _BOUNDARY_CHARS:
            probes = (
                (f"a{last_char}", char + suffix)
                for last_char in examples
                for suffix in ("", "a", "1", "  a", ".")
            )
            boundary_mask[last_bytes, ord(char)] = all(
                pre_tokenize(left + right) == pre_tokenize(left) + pre_tokenize(right)
                for left, right in probes
            )
    return boundary_mask


def _write_file(
    folder: str,
    layout: _SequenceLayout,
    encoders: WorkerLocal[FragmentEncoder],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a file and yield its manifest row. Empty partitions are skipped."""
    sequences = _encode_sequences(layout, encoders, batches)
    first_batch = next(sequences, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    filename = f"tokens-{shard:06}-{uuid.uuid4().hex}.arrows"
    entry = {
        "shard": shard,
        "file": filename,
        "n_documents": 0,
        "n_sequences": 0,
        "n_tokens": 0,
    }
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{filename}") as file, pa.ipc.new_stream(
        file, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], sequences):
            writer.write_batch(batch)
            entry["n_documents"] += len(batch["doc_ids"].values)
            entry["n_sequences"] += len(batch)
            entry["n_tokens"] += batch["attention_mask"].values.true_count
    yield pa.RecordBatch.from_pylist([entry])


def _encode_sequences(
    layout: _SequenceLayout,
    encoders: WorkerLocal[FragmentEncoder],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode one batch at a time, carrying over the tokens that do not fill a sequence."""
    ids = np.empty(0, layout.id_type)
    end_positions = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        encoded, offsets = encoders.get()(batch["text"])
        end_positions = np.append(
            end_positions, len(ids) + offsets[1:] + np.arange(len(batch))
        )
        ids = np.append(
            ids, np.insert(encoded.astype(layout.id_type), offsets[1:], layout.end_id)
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        n_packed_tokens = len(ids) - len(ids) % layout.length
        n_packed_docs = np.searchsorted(end_positions, n_packed_tokens)
        if n_packed_tokens:
            yield layout.batch(
                ids[:n_packed_tokens],
                end_positions[:n_packed_docs],
                doc_ids[:n_packed_docs],
            )
        ids = ids[n_packed_tokens:]
        end_positions = end_positions[n_packed_docs:] - n_packed_tokens
        doc_ids = doc_ids[n_packed_docs:]
    if len(ids):
        yield layout.batch(ids, end_positions, doc_ids)


def _read_files(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with filesystem.open_input_stream(f"{path}/{entry['file']}") as file:
            yield from _split_documents(pa.ipc.open_stream(file), entry["first_token"])


def _split_documents(
    sequences: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Split one file's sequences at document boundaries, dropping the padding after the last document."""
    carryover = np.empty(0, "<u4")
    for batch in sequences:
        ends = (
            len(carryover)
            + 1
            + np.flatnonzero(batch["end_mask"].flatten().to_numpy(zero_copy_only=False))
        )
        ids = np.concatenate(
            [carryover, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
        )
        offsets = np.append(0, ends)
        packed = build_binary_array(ids, offsets * ids.itemsize).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "ids": packed,
            }
        )
        carryover = ids[offsets[-1] :]
        start = start + offsets[-1]
