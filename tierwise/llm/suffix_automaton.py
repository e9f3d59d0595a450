"""Suffix automaton construction and vectorized cross-parsing of text batches."""

import numpy as np

from tierwise.llm.arrays import lengths_to_offsets

# Texts are parsed in parallel lanes of LANE_BYTES bytes. Each lane's start state is predicted by
# parsing the last WARMUP_BYTES bytes of the previous lane. Neither value affects the results.
LANE_BYTES = 256
WARMUP_BYTES = 64
# This byte never occurs in UTF-8, so it can safely pad a text's last lane.
PADDING = 0xFF


def automaton_edges(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of `reference` as (state, byte, next state) rows, rooted at 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, max_length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(transitions) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *transition)
        for state, outgoing in enumerate(transitions)
        for transition in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def split_into_lanes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one column per lane, and each text's lane offsets."""
    lengths = np.diff(offsets)
    padded = np.insert(data, np.repeat(offsets[1:], -lengths % LANE_BYTES), PADDING)
    return padded.reshape(-1, LANE_BYTES).T.copy(), lengths_to_offsets(
        -(-lengths // LANE_BYTES)
    )


class CrossParser:
    """Greedily splits texts into the longest phrases found in a reference text (Ziv-Merhav).

    The automaton is compiled into a transition table with one row per state and one column per
    distinct reference byte. When a match cannot be extended, the entry points to the state that
    starts the next phrase and has its lowest bit set. A byte that is absent from the reference
    counts as a separate phrase.
    """

    def __init__(self, edges: np.ndarray):
        source, byte, target = edges.T
        alphabet = np.unique(byte)
        unknown_col = len(alphabet)
        padding_col = len(alphabet) + 1
        n_cols = len(alphabet) + 2
        self.column_of = np.full(256, unknown_col, np.uint8)
        self.column_of[alphabet], self.column_of[PADDING] = (
            np.arange(len(alphabet)),
            padding_col,
        )

        # An extra state with no outgoing edges is used initially and after unknown bytes.
        sentinel_state = target.max(initial=0) + 1
        encoded_states = (2 * n_cols * np.arange(sentinel_state + 1)).astype(np.uint32)
        root_transitions = np.full(n_cols, encoded_states[sentinel_state])
        root_transitions[self.column_of[byte[source == 0]]] = encoded_states[
            target[source == 0]
        ]
        self.table = np.tile(root_transitions | 1, (sentinel_state + 1, 1))
        self.table[source, self.column_of[byte]] = encoded_states[target]
        self.table[:, padding_col] = encoded_states
        self.start = encoded_states[sentinel_state] >> 1

    def _parse_abreast(
        self, lanes: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Parse lanes in lockstep from `states`, returning end states and new phrase counts."""
        phrase_counts = np.zeros(lanes.shape[1], np.uint32)
        for byte_row in lanes:
            entries = self.table.take(states + self.column_of.take(byte_row))
            states = entries >> 1
            phrase_counts += entries & 1
        return states, phrase_counts

    def _parse_alone(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        n_phrases = 0
        for column in self.column_of[lane].tolist():
            state, begins_phrase = divmod(self.table.item(state + column), 2)
            n_phrases += begins_phrase
        return state, n_phrases

    def count_phrases(self, lanes: np.ndarray, lane_offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each text from `split_into_lanes`, matching a sequential parse.

        Two parses converge at their first shared phrase boundary, so nearly all predicted start
        states are correct. Mispredicted lanes are re-parsed in order from the previous lane's
        actual end state.
        """
        is_continuation = np.ones(lanes.shape[1] + 1, bool)
        is_continuation[lane_offsets] = False
        initial_states = np.full(lanes.shape[1], self.start)
        predicted_states, _ = self._parse_abreast(lanes[-WARMUP_BYTES:], initial_states)
        start_states = np.where(
            is_continuation[:-1], np.roll(predicted_states, 1), initial_states
        )
        end_states, phrase_counts = self._parse_abreast(lanes, start_states)
        for lane in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(end_states, 1))
        ).tolist():
            while is_continuation[lane] and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrase_counts[lane] = self._parse_alone(
                    lanes[:, lane], start_states.item(lane)
                )
                lane += 1
        return np.diff(lengths_to_offsets(phrase_counts)[lane_offsets])
