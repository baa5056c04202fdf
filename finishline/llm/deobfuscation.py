"""Normalize leetspeak, inserted separators and repeated characters with a noisy-channel model.

Each input character has a few candidate decodings: itself, a letter it substitutes for, or the
empty string if it is a separator or repeat. These form a lattice, and Viterbi decoding finds the
path that minimizes the sum of channel costs and character language model costs. Decoding runs on
every word with a leetspeak character or doubled letter, and across every *gap* (run of separators)
that has no space, is in a chain of single letters or scores much better when removed. Other text
is passed through.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from finishline.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask
from finishline.llm.char_model import (
    ORDER,
    SPACE,
    SYMBOL_BITS,
    Alphabet,
    CharModel,
    code_points,
)

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = (
    " .-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{WORD JOINER}"
)

# Channel costs in nats. The language model treats an unchanged leetspeak character as a
# zero-cost space, so it is penalized here instead.
SUBSTITUTION_COST = 2.0
UNCHANGED_SYMBOL_COST = 4.0
SEPARATOR_COST = 1.0
REPETITION_COST = 2.0
# Log odds against a space occurring inside a word. Prevents ordinary words from being merged.
WORD_BREAK_ODDS = 5.0

# Maximum lattice length and decoding batch size. Longer spans are split into multiple lattices.
_SPAN_CHARACTERS = 96
_SPANS_PER_BATCH = 2048
_LAST_SYMBOL_SHIFT = SYMBOL_BITS * (ORDER - 1)
# A space preceded by out-of-vocabulary symbols, because a span's left context is ignored.
_INITIAL_STATE = SPACE << (_LAST_SYMBOL_SHIFT - SYMBOL_BITS)
_LETTER, _SIGN, _SEPARATOR = 1, 2, 4


def readings(previous: str, written: str) -> list[tuple[str, float]]:
    """Return candidate (decoding, channel cost) pairs for a character, given the previous one."""
    candidates = [(written, UNCHANGED_SYMBOL_COST if written in LEETSPEAK else 0.0)]
    candidates += [(letter, SUBSTITUTION_COST) for letter in LEETSPEAK.get(written, "")]
    if written in SEPARATORS:
        candidates.append(("", SEPARATOR_COST))
    elif written == previous:
        candidates.append(("", REPETITION_COST))
    return candidates


class Deobfuscator:
    """Deobfuscates text using a character language model. Instantiated once per task.

    Paths whose cost exceeds the best path's by more than ``beam`` nats are pruned.
    """

    def __init__(self, model: CharModel, beam: float = 16.0):
        self.alphabet = Alphabet()
        self._model, self._beam = model, beam
        self._kinds = self.alphabet.is_letter.astype(np.uint8) * _LETTER
        self._kinds[code_points("".join(LEETSPEAK))] |= _SIGN
        self._kinds[code_points(SEPARATORS)] |= _SEPARATOR
        self._plain_symbols = self.alphabet.symbols.copy()
        for leet_char, letters in LEETSPEAK.items():
            self._plain_symbols[ord(leet_char)] = ord(letters[0])

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each possibly obfuscated span with its best decoding."""
        lowercased = pc.utf8_lower(texts).to_pylist()
        joined = "\n".join(lowercased)
        spans = self._suspicious_spans(joined)
        span_texts = sorted({joined[start:stop] for start, stop in spans}, key=len)
        decoded = (
            best
            for batch in batched(span_texts, _SPANS_PER_BATCH)
            for best in self.decode(batch)
        )
        replacements = dict(zip(span_texts, decoded))

        restored, offset, spans = [], 0, spans[::-1]
        for text in lowercased:
            parts, end = [], offset + len(text)
            while spans and spans[-1][0] < end:
                start, stop = spans.pop()
                parts += [joined[offset:start], replacements[joined[start:stop]]]
                offset = stop
            restored.append("".join(parts) + joined[offset:end])
            offset = end + 1
        return pa.array(restored, pa.string())

    def decode(self, spans: Sequence[str]) -> list[str]:
        """Return the best decoding of each span, advancing all lattices one character per step."""
        # Terminate each span with a newline so the model also scores the final word boundary.
        observed = code_points("".join(span + "\n" for span in spans))
        previous = code_points("".join(" " + span for span in spans)).astype(np.int64)
        pairs, pair_ids = np.unique(previous << 32 | observed, return_inverse=True)
        arcs_by_pair = [
            readings(*map(chr, divmod(pair, 2**32))) for pair in pairs.tolist()
        ]
        arcs = [arc for column in arcs_by_pair for arc in column]
        emitted = np.array([ord(text) if text else -1 for text, _ in arcs])
        channel_costs = np.array([cost for _, cost in arcs])
        arc_offsets = lengths_to_offsets([len(column) for column in arcs_by_pair])
        span_offsets = lengths_to_offsets([len(span) + 1 for span in spans])

        span_ids, costs = np.arange(len(spans)), np.zeros(len(spans))
        states = np.full(len(spans), _INITIAL_STATE, np.uint64)
        active, backpointers = np.arange(len(spans)), []
        while len(span_ids):
            column = span_offsets[span_ids] + len(backpointers)
            pair = pair_ids[column]
            arc_counts = arc_offsets[pair + 1] - arc_offsets[pair]
            paths = np.repeat(np.arange(len(span_ids)), arc_counts)
            arc_ids = concat_ranges(arc_offsets[pair], arc_counts)
            states, model_costs = self._advance(states[paths], emitted[arc_ids])
            span_ids, costs = (
                span_ids[paths],
                costs[paths] + channel_costs[arc_ids] + model_costs,
            )

            selected, is_best = self._survivors(span_ids, states, costs)
            is_last = (column[paths] + 1 == span_offsets[span_ids + 1])[selected]
            parents = active[paths[selected]]
            backpointers.append(
                (
                    parents,
                    emitted[arc_ids[selected]],
                    span_ids[selected],
                    is_last & is_best,
                )
            )
            active = np.flatnonzero(~is_last)
            span_ids, states, costs = (
                values[selected[active]] for values in (span_ids, states, costs)
            )
        return _trace_back(backpointers, len(spans))

    def _advance(
        self, states: np.ndarray, emitted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and the language model costs of the emitted characters.

        A state holds a path's most recent symbols. Empty emissions and repeated spaces leave
        it unchanged.
        """
        symbols = self.alphabet.symbols[emitted].astype(np.uint64)
        after_space = states >> (_LAST_SYMBOL_SHIFT - SYMBOL_BITS) == SPACE
        is_epsilon = (emitted < 0) | ((symbols == SPACE) & after_space)
        ngrams = states | (symbols << _LAST_SYMBOL_SHIFT)
        costs = np.where(is_epsilon, 0.0, self._costs(ngrams))
        return np.where(is_epsilon, states, ngrams >> SYMBOL_BITS), costs

    def _costs(self, ngrams: np.ndarray) -> np.ndarray:
        encoded = pa.array(ngrams).dictionary_encode()
        return self._model.costs(encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]

    def _survivors(self, span_ids: np.ndarray, states: np.ndarray, costs: np.ndarray):
        """Select the lowest-cost path per lattice and state, then apply beam pruning.

        Returns the selected path indices and a mask marking the best path in each lattice.
        """
        order = np.lexsort((costs, states, span_ids))
        selected = order[run_start_mask(span_ids[order], states[order])]
        selected = selected[np.lexsort((costs[selected], span_ids[selected]))]
        is_best = run_start_mask(span_ids[selected])
        in_beam = (
            costs[selected]
            <= costs[selected[is_best]][np.cumsum(is_best) - 1] + self._beam
        )
        return selected[in_beam], is_best[in_beam]

    def _suspicious_spans(self, text: str) -> list[tuple[int, int]]:
        """Return the (start, stop) offsets of possibly obfuscated words or chains of fragments."""
        padding = 4
        chars = code_points("\n" * padding + text + "\n" * padding)
        flags = self._kinds[chars]
        is_letter, is_leet, is_separator = (
            flags & flag > 0 for flag in (_LETTER, _SIGN, _SEPARATOR)
        )

        def peek(offset: int, values: np.ndarray) -> np.ndarray:
            return np.roll(values, -offset)

        doubled = chars == peek(1, chars)
        tripled = doubled & peek(1, doubled)
        # Treat three identical symbols as decoration, and a leading "(" or trailing "!" as
        # punctuation.
        is_leet &= ~(tripled | peek(-1, tripled) | peek(-2, tripled))
        can_start = is_leet & (chars != ord("("))
        can_end = is_leet & (chars != ord("!"))
        in_word = is_letter | is_leet
        in_token = in_word & ~is_separator
        is_isolated = in_token & ~peek(-1, in_token) & ~peek(1, in_token)
        is_substitution = (can_start & peek(1, is_letter)) | (
            can_end & peek(-1, is_letter)
        )
        starts, stops = _runs(in_word)
        leet_word_ids = np.unique(
            np.searchsorted(stops, np.flatnonzero(is_substitution), side="right")
        )
        decodable = is_letter.copy()
        decodable[
            concat_ranges(starts[leet_word_ids], (stops - starts)[leet_word_ids])
        ] = True

        starts, stops = _runs(is_separator)
        decodable &= ~is_separator
        between_isolated = is_isolated[starts - 1] & is_isolated[stops]
        mergeable = in_token[starts - 1] & in_token[stops]
        space_counts = np.cumsum(chars == SPACE, dtype=np.int32)
        mergeable &= space_counts[stops - 1] == space_counts[starts - 1]
        ambiguous = (
            decodable[starts - 1] & decodable[stops] & ~between_isolated & ~mergeable
        )
        symbols = np.where(decodable, self._plain_symbols[chars], SPACE)
        mergeable[ambiguous] = self._read_better_closed(
            symbols, starts[ambiguous], stops[ambiguous]
        )
        chainable = mergeable | between_isolated
        adjoins_next = stops + 1 == peek(1, starts)
        mergeable |= between_isolated & (
            (adjoins_next & peek(1, chainable)) | peek(-1, adjoins_next & chainable)
        )
        is_split = (
            is_separator & (chars != SPACE) & peek(-1, in_word) & peek(1, in_word)
        )
        is_split[concat_ranges(starts[mergeable], (stops - starts)[mergeable])] = True

        suspicious = (
            is_substitution
            | (is_letter & doubled)
            | (is_split & (peek(-1, is_letter) | peek(1, is_letter)))
        )
        in_span = in_word | is_split
        boundaries = np.flatnonzero(in_span != peek(-1, in_span))
        ends = np.unique(
            np.searchsorted(boundaries, np.flatnonzero(suspicious), side="right")
        )
        boundaries -= padding
        return [
            (start, min(start + _SPAN_CHARACTERS, stop))
            for span_start, stop in zip(
                boundaries[ends - 1].tolist(), boundaries[ends].tolist()
            )
            for start in range(span_start, stop, _SPAN_CHARACTERS)
        ]

    def _read_better_closed(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return a mask of gaps whose removal lowers n-gram cost enough to suggest a split word."""
        is_space = symbols == SPACE
        keep_mask = ~(is_space & np.roll(is_space, 1))
        collapsed = np.pad(symbols[keep_mask], ORDER, constant_values=SPACE).astype(
            np.uint64
        )
        offsets = np.cumsum(keep_mask, dtype=np.int32)[starts] + (ORDER - 1)
        context = sum(
            collapsed[offsets - lag] << (_LAST_SYMBOL_SHIFT - SYMBOL_BITS * lag)
            for lag in range(1, ORDER)
        )

        savings = -WORD_BREAK_ODDS - SEPARATOR_COST * (stops - starts)
        states = context
        for step in range(ORDER):
            ngrams = states | (collapsed[offsets + step] << _LAST_SYMBOL_SHIFT)
            savings += self._costs(ngrams)
            states = ngrams >> SYMBOL_BITS
        gaps, states = np.arange(len(offsets)), context
        for step in range(1, ORDER):
            ngrams = states | (collapsed[offsets[gaps] + step] << _LAST_SYMBOL_SHIFT)
            savings[gaps] -= self._costs(ngrams)
            has_savings = savings[gaps] > 0
            gaps = gaps[has_savings]
            states = ngrams[has_savings] >> SYMBOL_BITS
        return savings > 0


def _runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and stop offsets of each run of True. The last element must be False."""
    return np.flatnonzero(mask != np.roll(mask, 1)).reshape(-1, 2).T


def _trace_back(backpointers: list[tuple], n_spans: int) -> list[str]:
    """Reconstruct each span's decoded text by backtracking along its best path."""
    decoded = np.full((n_spans, len(backpointers)), -1)
    paths = np.empty(0, np.int64)
    for step, (parents, emitted, span_ids, is_best_final) in reversed(
        list(enumerate(backpointers))
    ):
        decoded[span_ids[paths], step] = emitted[paths]
        paths = parents[np.concatenate([paths, np.flatnonzero(is_best_final)])]
    return [
        "".join(chr(code_point) for code_point in row if code_point >= 0)
        for row in decoded.tolist()
    ]
