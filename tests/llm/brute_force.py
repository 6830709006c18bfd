"""Brute-force reference implementations used to verify the operators."""

import base64
import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from linestate.llm.byte_bpe import SPLIT_PATTERN


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def load_tiktoken_encoding(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def tokenize_documents(tokenizer_file, texts):
    """Tokenize each text without chunking and append the end-of-document token (id 0)."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encoded]


def text_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def without_repeats(texts, window_size):
    """Remove repeated byte windows and return (removed spans, remaining bytes) per text, in order."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        duplicate_mask = [False] * len(content)
        for start in range(len(content) - window_size + 1):
            if content[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = [True] * window_size
            seen.add(content[start : start + window_size])
        runs = groupby(range(len(content)), duplicate_mask.__getitem__)
        duplicate_runs = [list(run) for is_duplicate, run in runs if is_duplicate]
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            ([(run[0], run[-1] + 1) for run in duplicate_runs], remaining_bytes)
        )
    return results


def build_shingles(text, size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_near_duplicates(texts, shingle_size):
    """Return (shingle count, lowest index in its connected component) per text, in order."""
    shingle_sets, component_ids = [
        build_shingles(text, shingle_size) for text in texts
    ], list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return list(zip(map(len, shingle_sets), component_ids))
