"""Closed-form deficit round-robin (Shreedhar and Varghese 1996) over token queues, computable from any cycle.

In every cycle each queue is credited its quantum, sends as many whole packets as its deficit covers, and carries the
rest forward. The tokens sent after n cycles therefore equal the total credit rounded down to whole packets, and the
deficit is the remainder. A task can thus compute the deficits at any cycle without simulating earlier ones, and all
tasks together produce the same stream as a sequential loop.
"""

from dataclasses import dataclass

import numpy as np

from textvane.llm.arrays import run_start_mask, run_ids_from_lengths, concat_ranges

# Rounded to 16 fractional bits so that its multiples are exact in floating point.
_GOLDEN_RATIO_CONJUGATE = 40503 / 2**16


@dataclass(frozen=True)
class RoundRobin:
    """A schedule holding each queue's token count, packet size, packets credited per cycle and initial credit."""

    totals: np.ndarray
    packet: np.ndarray
    earning: np.ndarray
    head_start: np.ndarray

    @staticmethod
    def of(
        totals: np.ndarray,
        quanta: np.ndarray,
        min_turn: int,
        queue_ids: np.ndarray | None = None,
    ) -> "RoundRobin":
        """Build a schedule. The packet size is one token, or ``min_turn`` for queues with a quantum below that.

        Those queues get evenly staggered initial credit based on ``queue_ids``, so they do not all send at once.
        """
        packet_sizes = np.where(quanta < min_turn, min_turn, 1)
        queue_ids = np.arange(len(totals)) if queue_ids is None else queue_ids
        return RoundRobin(
            totals,
            packet_sizes,
            quanta / packet_sizes,
            (packet_sizes > 1) * (queue_ids * _GOLDEN_RATIO_CONJUGATE % 1),
        )

    def sent(self, queues: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent after the given number of cycles."""
        sendable_tokens = (
            np.floor(cycles * self.earning[queues] + self.head_start[queues])
            * self.packet[queues]
        )
        return np.minimum(sendable_tokens, self.totals[queues]).astype(np.int64)

    def place(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Like :meth:`cut`, but return stream positions instead of cycles. The schedule must include all queues."""
        rows, starts, part_lengths, cycles = self.cut(queues, offsets, lengths)
        queues = queues[rows]
        positions = offsets[rows] + starts
        for other_queue in range(len(self.totals)):
            positions += np.where(
                queues == other_queue,
                0,
                self.sent(other_queue, cycles + (other_queue < queues)),
            )
        return rows, starts, part_lengths, positions

    def cut(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split non-empty queue spans at turn boundaries.

        Return each part's span index, start within the span, length and the cycle in which it is sent.
        """
        # Probing one token per minimum turn length, plus the last token, finds every turn that overlaps a span.
        strides = (self.packet * np.maximum(1, self.earning.astype(np.int64)))[queues]
        n_probes = (lengths - 1) // strides + 2
        rows = run_ids_from_lengths(n_probes)
        probe_offsets = offsets[rows] + np.minimum(
            concat_ranges(0, n_probes) * strides[rows], lengths[rows] - 1
        )
        cycles = self._cycle_of(queues[rows], probe_offsets)
        is_new_turn = run_start_mask(rows, cycles)
        rows = rows[is_new_turn]
        cycles = cycles[is_new_turn]

        queues, offsets = queues[rows], offsets[rows]
        starts = np.maximum(offsets, self.sent(queues, cycles))
        ends = np.minimum(offsets + lengths[rows], self.sent(queues, cycles + 1))
        return rows, starts - offsets, ends - starts, cycles

    def _cycle_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        required_credit = (
            token_offsets // self.packet[queues] + 1 - self.head_start[queues]
        )
        cycles = np.ceil(required_credit / self.earning[queues]).astype(np.int64) - 1
        # Correct for floating-point error: the division may round differently from the multiplication in sent().
        cycles += self.sent(queues, cycles + 1) <= token_offsets
        return cycles - (self.sent(queues, cycles) > token_offsets)
