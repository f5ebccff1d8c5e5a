"""Tokenize text using a ``tokenizers`` file, caching the token ids of each distinct word per worker."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from leeway.errors import MissingInputError

_MAX_CACHED_CHUNKS = 1 << 20
_MAX_CACHED_BYTES = 32 << 20
_ENCODE_BATCH_SIZE = 2048


def read_tokenizer(filename: str, directory: str | None = None) -> dict:
    """Load a tokenizer file from ``directory`` (default ``$TOKENIZER_DIR``) as a state dict for ``encode``.

    Broadcast the result so that each worker reuses the parsed tokenizer and its word cache across tasks.
    """
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
    if not path.is_file():
        raise MissingInputError(f"no tokenizer at {path}")
    definition = path.read_text(encoding="utf-8")
    return {
        "definition": definition,
        "splits_at_words": _is_byte_level_bpe(json.loads(definition)),
    }


def encode(texts: pa.ChunkedArray, state: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids and the token count for each text.

    Nulls are treated as empty strings, and no special tokens are added.
    """
    if "tokenizer" not in state:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(state["definition"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        state.update(
            tokenizer=tokenizer,
            known=pa.array([], pa.large_binary()),
            ids=_encode_chunks(tokenizer, []),
        )
    texts = texts.cast(pa.large_binary()).fill_null(b"").combine_chunks()
    chunks, chunk_offsets = (
        _split_into_chunks(texts)
        if state["splits_at_words"]
        else (texts, np.arange(len(texts) + 1))
    )
    num_cached = len(state["known"])
    dict_encoded = pa.concat_arrays([state["known"], chunks]).dictionary_encode()
    ids_by_chunk = pa.concat_arrays(
        [
            state["ids"],
            _encode_chunks(state["tokenizer"], dict_encoded.dictionary[num_cached:]),
        ]
    )
    if dict_encoded.dictionary[:_MAX_CACHED_CHUNKS].nbytes <= _MAX_CACHED_BYTES:
        state.update(
            known=dict_encoded.dictionary[:_MAX_CACHED_CHUNKS],
            ids=ids_by_chunk[:_MAX_CACHED_CHUNKS],
        )
    token_ids = ids_by_chunk.take(dict_encoded.indices[num_cached:])
    return token_ids.values.to_numpy(), np.diff(
        token_ids.offsets.to_numpy()[chunk_offsets]
    )


def _is_byte_level_bpe(definition: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, which never merges across ``_split_into_chunks`` boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_boundary_sensitive_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in definition.get("added_tokens", [])
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
        or has_boundary_sensitive_tokens
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed byte-level BPE token boundaries. Return the chunks and each text's first chunk index.

    Splits occur before a space or newline followed by a visible character, and between a letter and a period or comma.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    # C2, E1, E2 and E3 are the UTF-8 lead bytes of non-ASCII whitespace characters.
    is_visible = (data > 32) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = ((data == ord(" ")) | (data == ord("\n")))[:-1] & is_visible[1:]
    is_boundary[1:-1] |= ((data == ord(".")) | (data == ord(",")))[1:] & is_letter[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(boundaries, offsets)


def _encode_chunks(tokenizer: Tokenizer, chunks: pa.Array | list) -> pa.Array:
    batches = [pa.array([], pa.large_list(pa.uint32()))]
    for start in range(0, len(chunks), _ENCODE_BATCH_SIZE):
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks[start : start + _ENCODE_BATCH_SIZE].to_pylist()
        ]
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        batches.append(
            pa.array([encoding.ids for encoding in encodings], batches[0].type)
        )
    return pa.concat_arrays(batches)
