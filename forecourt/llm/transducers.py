"""State machines for byte-level BPE: encoding bytes to tokens and decoding tokens to text."""

import struct
from collections.abc import Callable, Mapping

import numpy as np

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
# Base for packing two token ids into one integer. The highest id is a sentinel that ranks last.
PAIR_BASE = 1 << 31
NO_TOKEN = PAIR_BASE - 1
# Number of continuation bytes expected after each UTF-8 lead byte, or None for a continuation byte.
UTF8_CONTINUATION_COUNTS = (
    [0] * 0x80 + [None] * 0x40 + [1] * 0x20 + [2] * 0x10 + [3] * 0x08 + [0] * 0x08
)


class BoundedCache(dict):
    """A cache that computes values on first access and evicts all entries when it is full."""

    def __init__(self, compute: Callable, capacity: int):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key):
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class MergeTransducer:
    """A BPE encoder implemented as a finite-state transducer that reads each byte once.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is unchanged when
    re-encoded in isolation. A nondeterministic transducer can therefore guess token boundaries,
    walk the vocabulary trie, and validate each token against the previous one. The determinised
    version tracks all candidate tokenizations at once: its state is the bytes not yet emitted, and
    a token is emitted once all remaining candidates agree on it. This lookahead is bounded by the
    vocabulary (Berglund and van der Merwe, 2023). Transitions are built lazily, and at most
    `capacity` are cached.
    """

    def __init__(self, ranks: Mapping[bytes, int], capacity: int):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()} | {NO_TOKEN: b""}
        self._packed = {rank: struct.pack("<I", rank) for rank in ranks.values()}
        self._trie = {token[:end] for token in ranks for end in range(len(token))}
        self._longest = max(map(len, ranks))
        self.transitions = BoundedCache(self._transition, capacity)
        self._final_outputs = BoundedCache(self._final_output, capacity)
        self._stable = BoundedCache(self._survives_merging, capacity)

    def encode(self, piece: bytes) -> bytes:
        """Encode one pre-tokenized piece of text as little-endian uint32 token ids."""
        if piece in self._ranks:
            return self._packed[self._ranks[piece]]
        output = []
        pending = b""
        transitions = self.transitions
        for byte in piece:
            emitted, pending = transitions[pending + SINGLE_BYTES[byte]]
            output.append(emitted)
        return b"".join(output) + self._pack(self._final_outputs[pending])

    def _pack(self, ids: tuple[int, ...]) -> bytes:
        return b"".join(map(self._packed.get, ids))

    def _transition(self, pending: bytes) -> tuple[bytes, bytes]:
        """Return the packed ids that no input after `pending` can change, and the next state."""
        committed_ids = self._final_output(pending)
        consumed = len(pending)
        for start in range(max(len(pending) - self._longest, 0), len(pending)):
            if consumed and pending[start:] in self._trie:
                candidate_ids = self._final_outputs[pending[:start]]
                while committed_ids != candidate_ids[: len(committed_ids)]:
                    committed_ids, consumed = committed_ids[:-1], consumed - len(
                        self._tokens[committed_ids[-1]]
                    )
        return self._pack(committed_ids), pending[consumed:]

    def _final_output(self, pending: bytes) -> tuple[int, ...]:
        """Return the ids for `pending` if the piece ends here. Exactly one candidate is valid."""
        for start in range(max(len(pending) - self._longest, 0), len(pending)):
            if (last_id := self._ranks.get(pending[start:])) is not None:
                prefix_ids = self._final_outputs[pending[:start]]
                if self._stable[
                    (prefix_ids[-1] if prefix_ids else NO_TOKEN) * PAIR_BASE + last_id
                ]:
                    return (*prefix_ids, last_id)
        return ()

    def _survives_merging(self, pair: int) -> bool:
        """Return whether applying BPE merges to a token pair's bytes reproduces the same tokens."""
        left, right = map(self._tokens.get, divmod(pair, PAIR_BASE))
        data, get_rank = left + right, self._ranks.get
        boundaries = list(range(len(data) + 1))
        merge_ranks = [
            get_rank(data[start : start + 2], NO_TOKEN) for start in boundaries[:-2]
        ]
        while (rank := min(merge_ranks, default=NO_TOKEN)) != NO_TOKEN:
            merge_index = merge_ranks.index(rank)
            if boundaries.pop(merge_index + 1) == len(left):
                return False
            del merge_ranks[merge_index]
            for index in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(merge_ranks))
            ):
                merge_ranks[index] = get_rank(
                    data[boundaries[index] : boundaries[index + 2]], NO_TOKEN
                )
        return len(merge_ranks) == bool(left)


class StreamDecoder:
    """An incremental decoder from token ids to text that buffers incomplete UTF-8 sequences.

    `tokens` is an object array of token bytes, indexed by id. Invalid UTF-8 decodes to U+FFFD.
    """

    def __init__(self, tokens: np.ndarray):
        self._tokens, self._held = tokens, b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode `ids` and return the newly completed characters."""
        data = self._held + b"".join(self._tokens[ids].tolist())
        # The state is the number of continuation bytes still expected. Any non-continuation byte
        # resets it, so only the last three bytes need to be checked.
        missing_bytes, char_start = 0, len(data)
        for position in range(max(len(data) - 3, 0), len(data)):
            if (continuation_count := UTF8_CONTINUATION_COUNTS[data[position]]) is None:
                missing_bytes = max(missing_bytes - 1, 0)
            else:
                missing_bytes = continuation_count
                char_start = position
        decode_end = char_start if missing_bytes else len(data)
        self._held = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next stream."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
