"""Batch tokenization of short texts, using the library that matches the vocabulary file."""

import json
import os
import secrets
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_LIST_TYPE = pa.large_list(pa.uint32())

EncodeFn = Callable[[pa.Array], pa.LargeListArray]

_TEXTS_PER_CALL = 256
# The byte-level BPE pre-tokenization pattern, and the bytes its vocabulary does not remap.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Short Latin, Greek or Cyrillic text, whose letters all Unicode versions in use classify the same.
_FAST_PATH_TEXT_PATTERN = r"^[\n -~\x{a1}-\x{52f}]{1,64}$"


def load_vocabulary(suffix: str, content: bytes) -> EncodeFn:
    """Return an encoder from texts to token IDs that adds no special tokens, truncation or padding."""
    if suffix == ".model":
        processor = SentencePieceProcessor(model_proto=content)
        return lambda texts: pa.array(
            map(processor.encode, texts.to_pylist()), TOKEN_ID_LIST_TYPE
        )

    # Each Spark task gets only one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Segments between special tokens are encoded independently, much faster than separate inputs.
    # The separator is random so that it will not collide with input text.
    separator = "\0" + secrets.token_urlsafe(9)
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([separator])

    def encode_text(text: str) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    encode = _make_batched_encoder(encode_text, separator)
    config = json.loads(content)
    return (
        _with_tiktoken_fast_path(encode, config, separator)
        if _is_ranked_bpe(config)
        else encode
    )


def _make_batched_encoder(
    encode_text: Callable[[str], np.ndarray], separator: str
) -> EncodeFn:
    separator_ids = encode_text(separator)

    def encode(texts: pa.Array) -> pa.LargeListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        batches = (
            strings[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = np.concatenate(
            [
                separator_ids,
                *(encode_text(separator.join([*batch, ""])) for batch in batches),
            ]
        )
        offsets = np.flatnonzero(ids == separator_ids) - np.arange(len(texts) + 1)
        return pa.LargeListArray.from_arrays(offsets, ids[ids != separator_ids])

    return encode


def _is_ranked_bpe(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE with token IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
    )
    if not is_plain_bpe:
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _with_tiktoken_fast_path(
    fallback_encode: EncodeFn, config: dict, separator: str
) -> EncodeFn:
    """Route eligible texts to ``tiktoken``, which applies the same merges several times faster."""
    model = config["model"]
    non_printable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    unicode_to_byte = dict(enumerate(non_printable_bytes, 256))
    n_ranks = 256 + len(model["merges"])
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < n_ranks
    }
    encoding = tiktoken.Encoding(
        "bpe",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={separator: n_ranks},
    )
    fast_encode = _make_batched_encoder(
        partial(encoding.encode_to_numpy, allowed_special="all"), separator
    )

    def encode(texts: pa.Array) -> pa.LargeListArray:
        is_eligible = pc.match_substring_regex(texts, _FAST_PATH_TEXT_PATTERN)
        for prefix in {token["content"][:2] for token in config["added_tokens"]}:
            is_eligible = pc.and_not(is_eligible, pc.match_substring(texts, prefix))
        fallback_texts = texts.filter(pc.invert(is_eligible))
        fast_texts = texts.filter(is_eligible)
        restore_indices = pc.rank(is_eligible, tiebreaker="first").to_numpy() - 1
        return pa.concat_arrays(
            [fallback_encode(fallback_texts), fast_encode(fast_texts)]
        ).take(restore_indices)

    return encode
