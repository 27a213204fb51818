"""Loaders for public tokenizer files. Files are read once on the driver and shipped to executors with the tasks."""

import base64
import os
import sys
from itertools import groupby
from pathlib import Path

import regex
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 32 << 20

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_FALLBACK_MODEL_FILE = "piece_bpe_32k.model"

# Pre-tokenization pattern that GPT-2 style tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder of tokenizer files, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def read_vocabulary(path: str | Path) -> bytes:
    """Read a tokenizer file, which must be small enough to ship with every task."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse lines of a Base64-encoded token and its rank into a token-to-rank mapping."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }


def pin_unicode_version(pattern: str) -> tuple[str, str]:
    """Return ``pattern`` pinned to tiktoken's Unicode version, and a character class of the affected characters.

    The ``regex`` package may support a newer Unicode version. It would then classify as letters or digits some
    characters that tiktoken still treats as unassigned, and split text containing them differently.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # The last code point will never be assigned, so it is a safe placeholder that keeps the classes non-empty.
    mismatched_ranges = placeholder = chr(sys.maxunicode)
    for category in sorted(set(regex.findall(r"\\p\{\w+\}", pattern))):
        regex_matches = regex.findall(category, all_chars)
        encoding = tiktoken.Encoding(
            "category", pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        newer_ranges = _to_character_ranges(
            set(regex_matches)
            - set(bytes(encoding.encode_ordinary("".join(regex_matches))).decode())
        )
        pattern = pattern.replace(
            category, f"[{category}--[{newer_ranges}{placeholder}]]"
        )
        mismatched_ranges += newer_ranges
    return f"(?V1){pattern}", f"[{mismatched_ranges}]"


def _to_character_ranges(characters: set[str]) -> str:
    runs = groupby(
        enumerate(sorted(characters)), lambda entry: ord(entry[1]) - entry[0]
    )
    return "".join(
        f"{run[0][1]}-{run[-1][1]}" for run in (list(entries) for _, entries in runs)
    )
