"""Tokenize Arrow string arrays, producing exactly the same ids as the `tokenizers` library.

A byte-level BPE tokenizer never merges across certain boundaries, such as the space after a word.
Texts are split at those boundaries, and each distinct piece is encoded once and cached. Other
tokenizer types fall back to encoding whole texts.
"""

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from quakelake.llm.workers import lengths_to_offsets, get_bytes_and_offsets

# Per-worker piece cache limits. Reaching either one evicts everything but the latest batch.
_KNOWN_BYTES, _KNOWN_BATCHES = 20 << 20, 256
# Maximum number of pieces concatenated into one tokenizer input.
_JOINED_PIECES = 128
# Matches added tokens that cannot contain a split point.
_UNCUT = re.compile(r"[^\s.,]+")


class TextEncoder:
    """Encodes texts without adding special tokens, truncating or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._may_cut = _is_byte_level_bpe(self._tokenizer) and self._token_bytes.all()
        self._id_type = np.min_scalar_type(len(self._token_bytes))
        id_list_type = pa.list_(pa.from_numpy_dtype(self._id_type))
        self._known = pa.schema(
            {"piece": pa.string(), "ids": id_list_type}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. `texts` must not contain nulls."""
        if not self._may_cut:
            return self._ask(texts)
        data, text_offsets = get_bytes_and_offsets(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        pieces = _to_string_array(data, split_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return ids.values.to_numpy().astype(np.int32), token_offsets

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct pieces, encoding and storing any cache misses."""
        piece_indices = pc.index_in(self._known["piece"], pieces)
        hit_indices = piece_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        uncached = pieces.take(miss_indices)
        new_entries = pa.table(
            {"piece": uncached, "ids": self._encode_pieces(uncached)}
        )
        id_chunks = [
            *self._known["ids"].filter(piece_indices.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        ids = pa.concat_arrays(id_chunks).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )
        if (
            self._known.nbytes < _KNOWN_BYTES
            and self._known["ids"].num_chunks < _KNOWN_BATCHES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        else:
            self._known = pa.table({"piece": pieces, "ids": ids})
        return ids

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode adjacent pieces together where safe, then split the ids by token byte length."""
        data, byte_offsets = get_bytes_and_offsets(pieces)
        must_split = ~_safe_split_mask(data)[byte_offsets]
        must_split[::_JOINED_PIECES] = True
        ids, _ = self._ask(_to_string_array(data, byte_offsets[must_split]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), ids.astype(self._id_type)
        )

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text at a time so the library uses only the core allocated to this task.
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            list(map(len, ids))
        )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return TextEncoder(definition)


def _is_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.content.isascii()
            and _UNCUT.fullmatch(token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where splitting does not change the tokenization.

    A split is safe between a visible character and a space, between a letter and a period or comma,
    and between a single newline and a letter. Visible characters are graphic ASCII characters and
    two-byte characters above U+00BF, none of which is whitespace.
    """
    is_visible = data - np.uint8(0x21) < 0x5E
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible[:-1] & (data[1:] == ord(" "))
    split_mask[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    split_mask[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return split_mask


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )
