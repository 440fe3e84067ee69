"""A byte-level BPE vocabulary, read from a `tokenizer.json` file.

Text is split into words by the file's own normalizer and pre-tokenizer, so that their Unicode tables apply. Merging
and decoding are implemented in this package.
"""

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tremorlake.llm.arrays import lengths_to_offsets, sum_lists
from tremorlake.llm.bpe_merges import MergeTable

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100 upward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_SAMPLE_FRAGMENTS = (
    "It's",
    " 12",
    " 345",
    " o'clock,\n ",
    " -",
    " -",
    " and",
    " so.\t",
)


class Vocabulary:
    """Tokens and merges loaded from the tokenizer file at `path`. Raises `ValueError` for unsupported options."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        model = config["model"]
        vocab = config["model"]["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        chars = list(map(chr, range(ord(max(_CHAR_TO_BYTE)) + 1)))
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocab.get(char, -1) for char in chars])
        self._final_ids = np.array([vocab.get(char + suffix, -1) for char in chars])

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        specials_by_length = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        fragment_words = [
            word for fragment in _SAMPLE_FRAGMENTS for word in self._words(fragment)
        ]
        if fragment_words != self._words("".join(_SAMPLE_FRAGMENTS)):
            raise ValueError(
                "Tokenizers that join words across spaces are not supported."
            )

        self.decodes_to_bytes = config["decoder"] is not None
        id_to_bytes = {
            token_id: (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if self.decodes_to_bytes
                else token.encode()
            )
            for token, token_id in vocab.items()
        } | {token_id: token.encode() for token, token_id in self._special_ids.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

    def encode(self, fragments: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each fragment."""
        words = []
        word_offsets = []
        special_ids_by_index = {}
        for fragment in fragments:
            for i, part in enumerate(self._specials.split(fragment)):
                if i % 2:
                    # Use a one-character word as a placeholder for the special token.
                    special_ids_by_index[len(words)] = self._special_ids[part]
                    words.append("!")
                else:
                    words += self._words(part)
            word_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols = self._inner_ids[code_points]
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        symbols[last_indices[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        tokens, counts = self._merges.apply(symbols, lengths)
        return tokens, sum_lists(counts, np.diff([0, *word_offsets]))

    def _words(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    suffix = model.get("end_of_word_suffix") or ""
    requirements = {
        "a BPE model": model.get("type") == "BPE",
        f"none of {_UNSUPPORTED_MODEL_OPTIONS}": not any(
            map(model.get, _UNSUPPORTED_MODEL_OPTIONS)
        ),
        "a byte-level pre-tokenizer": '"ByteLevel"'
        in json.dumps(config["pre_tokenizer"]),
        "a token for every byte": all(
            char + ending in model["vocab"]
            for char in _CHAR_TO_BYTE
            for ending in ("", suffix)
        ),
        "a byte-level decoder or none": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added tokens that match literally and hold no space": not any(
            " " in token["content"] or any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
            for token in config["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer must have {', '.join(unmet)}.")
