"""Tokenize documents into chunks of token ids that fit in a training sequence."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import partial
from string import ascii_letters, punctuation

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattlake.llm.corpus import text_bytes
from wattlake.llm.tasks import BatchIterator, map_batches

ID_BYTES = 4

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 32
_PROBE_TEXT = (
    " It's  a\tTest,\n\nof 12 34 \r\n(white) \x0b SPACE?! and; so: on... \x0c. Café "
)


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per token chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded in full without adding special tokens, then ``end_id`` is appended. A
    document is split only if it exceeds ``max_tokens``, and only its last chunk can be shorter.
    ``start`` is the chunk's token offset in the document, and ``ids`` holds little-endian unsigned
    32-bit integers. ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to be
    readable from the driver.

    A null or empty text produces one chunk containing only ``end_id``. Each row is a separate
    document regardless of its id. Other columns are ignored, and an empty corpus returns no rows.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    texts_df = docs.select(
        F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text")
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return map_batches(
        texts_df,
        partial(_tokenize_partition, broadcast_state, max_tokens, end_id),
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def _tokenize_partition(
    shared: Broadcast, max_tokens: int, end_id: int, blocks: BatchIterator
) -> Iterator[tuple]:
    encode = _make_encoder(*shared.value)
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in blocks:
        chunks = []
        for row_index, ids in enumerate(encode(batch["text"])):
            ids += eos_bytes
            for chunk_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, max_tokens)
            ):
                chunk = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
                chunks.append(
                    (row_index, chunk_index, start, len(chunk) // ID_BYTES, chunk)
                )
        row_indices, *columns = map(list, zip(*chunks))
        yield batch["doc_id"].take(row_indices), *columns


def _make_encoder(
    tokenizer: Tokenizer, memo: dict[bytes, bytes]
) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes each text in a batch as token ids.

    A tokenizer that lowercases, drops whitespace and splits on punctuation produces the same ids
    when encoding word by word, which is several times faster. This is detected using a probe text
    and the tokenizer's added tokens. Other tokenizers fall back to encoding the full text.
    """

    def encode_full_texts(texts: pa.Array) -> list[bytes]:
        return [_encode_text(tokenizer, text) for text in texts.to_pylist()]

    encode_by_word = partial(_encode_with_word_cache, tokenizer, memo)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    suffixed_words = [f"Word{suffix}" for suffix in (*punctuation, *added_tokens)]
    probe = pa.array([_PROBE_TEXT, *added_tokens, *suffixed_words], pa.binary())
    return (
        encode_by_word
        if encode_by_word(probe) == encode_full_texts(probe)
        else encode_full_texts
    )


def _encode_with_word_cache(
    tokenizer: Tokenizer, memo: dict[bytes, bytes], texts: pa.Array
) -> list[bytes]:
    """Encode each distinct word in a batch once, caching up to ``_MAX_CACHED_WORDS`` words.

    A plain word (ASCII letters with optional trailing punctuation) is looked up as those two parts,
    so ``Word``, ``word`` and ``word.`` share a cache entry. The letters need no normalization or
    pre-tokenization and are passed directly to the tokenizer's model.
    """
    model_tokenize = tokenizer.model.tokenize

    def encode_and_cache(word: bytes) -> bytes:
        if word.isalpha():
            ids = array(
                "I", [token.id for token in model_tokenize(word.decode())]
            ).tobytes()
        else:
            ids = _encode_text(tokenizer, word)
        if len(memo) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            memo[word] = ids
        return ids

    def lookup_ids(parts: pa.Array) -> pa.Array:
        dict_encoded = parts.view(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = [memo.get(word) or encode_and_cache(word) for word in distinct_words]
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.values
    stems = pc.ascii_rtrim(words, punctuation)
    is_plain = pc.ascii_is_alpha(stems)
    stem_ids = lookup_ids(pc.if_else(is_plain, pc.ascii_lower(stems), words))
    punctuation_ids = lookup_ids(
        pc.if_else(is_plain, pc.ascii_ltrim(words, ascii_letters), "")
    )
    ids_per_word = pc.binary_join_element_wise(stem_ids, punctuation_ids, b"")
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
    ).to_pylist()


def _encode_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    encoding = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
    return array("I", encoding.ids).tobytes()
