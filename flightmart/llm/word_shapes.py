"""Word shape features. For example, ``Dr.`` maps to ``Xx.`` and ``555-01`` maps to ``ddd-dd``."""

import re
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightmart.llm.arrays import lengths_to_bounds, to_binary
from flightmart.llm.spelling import DIGIT, OTHER, Spelling
from flightmart.llm.text import Words, word_cache

# Context keywords that get lexical features in addition to shape features, grouped by cue type.
CUES = {
    "at": "at",
    "card": "amex card credit debit mastercard visa",
    "copula": "am is",
    "dot": "dot",
    "greeting": "dear regards signed sincerely",
    "host": "host ip server",
    "name": "name named",
    "number": "build id invoice isbn order serial version",
    "phone": "call cell fax mobile phone tel telephone",
    "role": "applicant attn author contact customer patient recipient sender",
    "ssn": "security ssn",
    "street": "ave avenue blvd boulevard court drive lane place rd road square st street way",
    "title": "dr frau herr miss mme mr mrs ms prof sr sra",
}
CUE_BY_WORD = {word: cue for cue, words in CUES.items() for word in words.split()}
# Shape symbol for each character class. ASCII punctuation is preserved as is.
CHAR_CLASS_SYMBOLS = np.frombuffer(b"~dxxXx", np.uint8)
SHAPE_CORE_PATTERN = re.compile(r"[Xxd](?:.*[Xxd])?", re.DOTALL)
MAX_SHAPE_LENGTH = 24


@dataclass(frozen=True)
class ShapedWords:
    """Tokenized lines as a ragged array of word ``types``, with the ``features`` of each type."""

    types: np.ndarray
    bounds: np.ndarray
    features: list[tuple[str, ...]]

    @classmethod
    def of(cls, lines: pa.Array) -> "ShapedWords":
        words = Words.of(lines)
        shapes = _compute_shapes(words.distinct).dictionary_encode()
        normalized = pc.ascii_lower(pc.ascii_trim(words.distinct, punctuation))
        matched_cue_ids = pc.index_in(
            normalized, pa.array(CUE_BY_WORD.keys(), normalized.type)
        )
        # National phone numbers start with a zero in most countries, whereas quantities do not.
        cues = [*CUE_BY_WORD.values(), "leading zero", ""]
        fallback_cue_ids = pc.if_else(
            pc.starts_with(normalized, "0"), len(cues) - 2, len(cues) - 1
        )
        cue_ids = pc.coalesce(matched_cue_ids, fallback_cue_ids).to_numpy()
        shape_cue_ids = shapes.indices.to_numpy() * len(cues) + cue_ids
        types = pa.array(shape_cue_ids).dictionary_encode()
        distinct_shapes = shapes.dictionary.cast(pa.string()).to_pylist()
        features = [
            shape_features(
                distinct_shapes[pair_id // len(cues)], cues[pair_id % len(cues)]
            )
            for pair_id in types.dictionary.to_pylist()
        ]
        return cls(
            types.indices.to_numpy().astype(np.intp)[words.codes],
            words.bounds,
            features,
        )

    def encoded(
        self, columns: dict[str, int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature matrix for ``columns``, each word's row index and the line bounds.

        Types that differ only in other features share a row, so noise cannot inflate the matrix.
        """
        row_ids = {}
        active_cols = (
            tuple(columns[n] for n in names if n in columns) for names in self.features
        )
        type_rows = np.array(
            [row_ids.setdefault(c, len(row_ids)) for c in active_cols], np.intp
        )
        matrix = np.zeros((len(row_ids), len(columns)), bool)
        for col_ids, row_id in row_ids.items():
            matrix[row_id, list(col_ids)] = True
        return matrix, type_rows[self.types], self.bounds


@word_cache(2**14)
def shape_features(shape: str, cue: str) -> tuple[str, ...]:
    """Return a word's features: fine and coarse core shapes, surrounding punctuation and cue."""
    match = SHAPE_CORE_PATTERN.search(shape)
    if not match:
        return "bias", "no core", f"mark={shape[0]}"
    core = match[0]
    prefix = shape[: match.start()]
    suffix = shape[match.end() :]
    coarse = re.sub(
        r"[Xxd]*[Xx][Xxd]*|d+", lambda m: "w" if m[0].strip("d") else "n", core[:99]
    )
    features = [
        "bias",
        f"shape={core if len(core) <= MAX_SHAPE_LENGTH else 'long'}",
        f"rough={coarse if len(coarse) <= MAX_SHAPE_LENGTH else 'long'}",
        f"digits={min(core.count('d'), 20)}",
        f"before={prefix[-1:]}",
        f"after={suffix[:1]}",
    ]
    if core.count("@") == 1 and "." in core.partition("@")[2] and core[-1] != "d":
        features.append("mailbox")
    if cue:
        features += [f"cue={cue}", f"cue={cue} as {prefix[-1:]}{core}"]
    return tuple(features)


def _compute_shapes(words: pa.Array) -> pa.Array:
    """Return word shapes as bytes, with one symbol per digit or run of same-case letters."""
    chars = Spelling(words)
    is_literal = (chars.classes == OTHER) & (chars.points < 128)
    symbols = np.where(
        is_literal, chars.points.astype(np.uint8), CHAR_CLASS_SYMBOLS[chars.classes]
    )
    keep_mask = (chars.classes <= DIGIT) | (symbols != np.roll(symbols, 1))
    keep_mask[chars.bounds[1:] - 1] = False
    return to_binary(symbols[keep_mask], lengths_to_bounds(keep_mask)[chars.bounds])
