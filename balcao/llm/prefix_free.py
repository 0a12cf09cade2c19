"""Fixed-depth suffix sorting of a corpus using prefix-free parsing.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A *trigger* is a short string whose
rolling hash is small, and a *phrase* runs from just after the start of one trigger to the end of the next. Every
suffix of the corpus is then a suffix of a phrase followed by the rest of the parse, so it is enough to sort the
suffixes of the distinct phrases (the *dictionary*) and the suffixes of the *parse*, and combine the two ranks.
The bytes of a duplicated passage are sorted only once.

The fixed depth has two consequences. First, a parse entry needs only a few bytes after its trigger, so entries can
be sorted independently of their documents. Second, if no trigger occurs within that depth, the minimizer (the
string with the smallest hash) is used instead, so equal strings always end their phrases at the same trigger.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from balcao.llm.arrays import expand_counts, rolling_hashes, row_hashes, mark_run_starts


@dataclass(frozen=True)
class Parsing:
    """Sorts suffixes by their first ``depth`` bytes. About one in ``period`` ``width``-byte strings is a trigger."""

    depth: int
    width: int
    period: int

    @classmethod
    def for_depth(cls, depth: int) -> "Parsing":
        """Choose parameters so that triggers are long enough to be rare and phrases are about twice that length."""
        if not 1 <= depth < 2**15:
            raise ValueError(
                "The length of a repeat must lie between 1 and 32767 bytes."
            )
        return cls(depth, width=max(1, depth // 3), period=max(2, depth))

    @property
    def reach(self) -> int:
        """Maximum distance that a suffix's first ``depth`` bytes can extend before or after its trigger."""
        return self.depth - self.width

    @property
    def entry(self) -> np.dtype:
        """Structured dtype for one occurrence of a phrase.

        ``context`` has the trigger in the middle, ``lead`` bytes of the phrase before it, ``trail`` bytes of the
        parse after it, and zero padding. ``position`` is the trigger's byte offset in the text keyed by ``doc_id``
        and ``variant``. When periodic text repeats an entry consecutively, ``extent`` is the distance to the last one.
        """
        location_fields = [
            ("doc_id", "i8"),
            ("variant", "i8"),
            ("position", "i4"),
            ("extent", "i4"),
        ]
        return np.dtype(
            [
                *location_fields,
                ("lead", "i2"),
                ("trail", "i2"),
                ("context", "u1", (self.depth + self.reach,)),
            ]
        )

    def phrases(
        self, data: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the trigger offset, lead and trail of each phrase in ``data``, whose texts end at ``text_ends``."""
        keys = np.maximum(
            rolling_hashes(data, self.width), np.uint32(2**32 // self.period)
        ).astype(np.uint64)
        keys = keys << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
        window_size = 1
        while window_size <= self.reach:
            step = min(window_size, self.reach + 1 - window_size)
            keys = np.minimum(keys[:-step], keys[step:])
            window_size = window_size + step
        suffix_to_trigger = keys.astype(np.uint32).view(np.int32)
        for distance in range(1, self.depth):
            invalid_starts = text_ends - distance
            suffix_to_trigger[
                invalid_starts[
                    (invalid_starts >= 0) & (invalid_starts < len(suffix_to_trigger))
                ]
            ] = -1
        run_starts = np.flatnonzero(mark_run_starts(suffix_to_trigger))
        run_ends = np.append(run_starts, len(suffix_to_trigger))[1:] - 1
        triggers = suffix_to_trigger[run_starts]
        is_valid = triggers >= 0
        return (
            triggers[is_valid],
            (triggers - run_starts)[is_valid],
            (run_ends + self.reach - triggers)[is_valid],
        )

    def contexts(self, data: np.ndarray, triggers: np.ndarray) -> np.ndarray:
        """Return each trigger with ``reach`` bytes of context on either side; see :meth:`trim`."""
        return sliding_window_view(np.pad(data, self.reach), self.depth + self.reach)[
            triggers
        ]

    def trim(self, entries: np.ndarray) -> None:
        """Zero the context bytes outside each entry's lead and trail, in place."""
        masks = sliding_window_view(
            np.repeat(np.uint8([0, 255]), self.reach), self.reach
        )
        entries["context"][:, : self.reach] &= masks[entries["lead"]]
        entries["context"][:, self.depth :] &= masks[:, ::-1][entries["trail"]]

    def trigger_hashes(self, entries: np.ndarray) -> np.ndarray:
        return row_hashes(entries["context"][:, self.reach : self.depth])

    def suffixes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry index and lead (bytes before the trigger) of every full-depth suffix in ``entries``."""
        entry_idx, offsets = expand_counts(
            entries["lead"].astype(np.int64) + entries["trail"] - self.reach + 1
        )
        return entry_idx, entries["lead"][entry_idx] - offsets

    def corpus_order(
        self, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted :meth:`suffixes` and a mask of those whose first ``depth`` bytes differ from the previous one.

        The order is lexicographic among suffixes whose phrases end at the same trigger, which equal suffixes always do.
        """
        entry_idx, leads = self.suffixes(entries)
        trailing_bytes = np.ascontiguousarray(entries["context"][:, self.depth :])
        parse_ranks = _rank_substrings(
            trailing_bytes, np.arange(len(entries)) * self.reach, entries["trail"]
        )
        phrase_rank = self._dictionary_ranks(entries, entry_idx, leads)
        parse_rank = parse_ranks[entry_idx]
        order = np.argsort(phrase_rank * len(entries) + parse_rank)
        entry_idx, leads = entry_idx[order], leads[order]

        differs = mark_run_starts(phrase_rank[order])
        unresolved = np.flatnonzero(~differs & mark_run_starts(parse_rank[order]))
        mismatches = (
            trailing_bytes[entry_idx[unresolved]]
            != trailing_bytes[entry_idx[unresolved - 1]]
        )
        differs[unresolved] = (
            mismatches & (np.arange(self.reach) < self.reach - leads[unresolved, None])
        ).any(axis=1)
        return entry_idx, leads, differs

    def _dictionary_ranks(
        self, entries: np.ndarray, entry_idx: np.ndarray, suffix_leads: np.ndarray
    ) -> np.ndarray:
        """Return the rank of each suffix's phrase portion in the dictionary's suffix array."""
        phrases = np.ascontiguousarray(entries["context"][:, : self.depth])
        entry_leads = entries["lead"].astype(np.int64)
        triggers = np.arange(len(entries)) * self.depth + self.reach
        phrase_ranks = _rank_substrings(
            phrases, triggers - entry_leads, entry_leads + self.width
        )
        _, dictionary, entry_to_phrase = np.unique(
            phrase_ranks, return_index=True, return_inverse=True
        )

        suffix_counts = entry_leads[dictionary] + 1
        phrase_idx, leads = expand_counts(suffix_counts)
        suffix_ranks = _rank_substrings(
            phrases, triggers[dictionary][phrase_idx] - leads, leads + self.width
        )
        return suffix_ranks[
            (np.cumsum(suffix_counts) - suffix_counts)[entry_to_phrase][entry_idx]
            + suffix_leads
        ]


_LEADING_BYTE_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * count) for count in range(9)], np.uint64
)


def _rank_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the lexicographic rank of each given substring of ``data``: the number that are strictly smaller.

    Substrings are sorted seven bytes at a time, and only those still tied continue to the next pass.
    """
    padded = np.append(data.ravel(), np.zeros(8, np.uint8))
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    offset = 0
    while len(tied):
        remaining = np.minimum(lengths[tied] - offset, 8).astype(np.uint64)
        keys = (
            words[starts[tied] + offset] & _LEADING_BYTE_MASKS[np.minimum(remaining, 7)]
            | remaining
        )
        order = np.argsort(keys)
        if offset:
            order = order[
                np.argsort(ranks[tied[order]] * len(tied) + np.arange(len(tied)))
            ]
        tied, keys, positions = tied[order], keys[order], np.arange(len(tied))
        old_group_starts = mark_run_starts(ranks[tied])
        new_group_starts = old_group_starts | mark_run_starts(keys)
        ranks[tied] += np.maximum.accumulate(
            positions * new_group_starts
        ) - np.maximum.accumulate(positions * old_group_starts)
        is_singleton = new_group_starts & np.append(new_group_starts[1:], True)
        tied = tied[~is_singleton & (remaining[order] == 8)]
        offset = offset + 7
    return ranks
