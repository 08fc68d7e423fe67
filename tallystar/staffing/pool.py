"""In-memory scheduling of a bounded number of bookings across a small staff pool, run within one Spark task.

Days are working days, indexed from the start of the calendar. A booking covers ``first`` (inclusive) to ``stop``
(exclusive) at ``hours / (stop - first)`` hours per day.
"""

import math

import numpy as np
import pandas as pd


class StaffPool:
    """Tracks each member's available hours per day."""

    def __init__(self, members: pd.DataFrame, horizon: int, capacity: float):
        members = members.sort_values("person", ignore_index=True)
        self.capacity = capacity
        self.persons = members["person"].to_numpy()
        self.with_role = members.explode("roles").groupby("roles").groups
        self.free = np.full((len(members), horizon), capacity)
        for free_hours, loads in zip(self.free, members["loads"]):
            for interval in () if loads is None else loads:
                free_hours[interval["day"] : interval["until"]] -= interval["load"]

    def earliest(self, booking: tuple, max_delay: int) -> tuple[int, int, int] | None:
        """Return the earliest (member, first, stop) slot in the booking's role, or None. Ties go to its owner."""
        candidates = self.with_role[booking.job_role].to_numpy()
        candidates = candidates[
            np.argsort(self.persons[candidates] != booking.person, kind="stable")
        ]
        first = booking.first
        stop = booking.stop
        horizon = self.free.shape[1]
        duration = max(stop - first, math.ceil(booking.hours / self.capacity))
        if first < 0 or duration > horizon - first:
            available = (
                self.free[candidates, _day_slice(first, stop)]
                >= booking.hours / (stop - first)
            ).all(axis=1)
            return (
                (candidates[available.argmax()], first, stop)
                if available.any()
                else None
            )
        # Most bookings fit on their original dates, so try those before searching the rest of the calendar.
        for end in sorted({first + duration, first + duration + max_delay}):
            blocked = np.cumsum(
                self.free[candidates, first:end] < booking.hours / duration, axis=1
            )
            blocked = np.pad(blocked, ((0, 0), (1, 0)))
            fits = (blocked[:, duration:] == blocked[:, :-duration]).T
            if fits.any():
                delay, candidate_index = np.unravel_index(fits.argmax(), fits.shape)
                return (
                    candidates[candidate_index],
                    first + delay,
                    first + delay + duration,
                )
        return None

    def book(self, booking: tuple, member: int, first: int, stop: int) -> tuple:
        self.free[member, _day_slice(first, stop)] -= booking.hours / (stop - first)
        return booking.booking, booking.hours, self.persons[member], first, stop


def offers(pool: StaffPool, bookings: pd.DataFrame) -> list[tuple]:
    """Return the booking ID, pool ID, minimum delay and reassignment flag for each booking that would fit."""
    slots = (
        (booking, pool.earliest(booking, pool.free.shape[1]))
        for booking in bookings.itertuples()
    )
    return [
        (
            booking.booking,
            booking.pool,
            slot[1] - booking.first,
            pool.persons[slot[0]] != booking.person,
        )
        for booking, slot in slots
        if slot
    ]


def place(pool: StaffPool, bookings: pd.DataFrame) -> list[tuple]:
    """Assign slots to the bookings that fit, trying original slots first, then reassignments, then delays."""
    bookings = bookings.sort_values(
        ["hours", "first", "lot"], ascending=[False, True, True]
    )
    slots = {}
    for member, person in enumerate(pool.persons):
        for booking in _pack_bookings(
            list(bookings[bookings["person"] == person].itertuples()), pool.free[member]
        ):
            slots[booking.booking] = pool.book(
                booking, member, booking.first, booking.stop
            )
    for allow_delay in (False, True):
        for booking in bookings[~bookings["booking"].isin(list(slots))].itertuples():
            if slot := pool.earliest(booking, booking.max_delay if allow_delay else 0):
                slots[booking.booking] = pool.book(booking, *slot)
    return list(slots.values())


def _day_slice(first: int, stop: int) -> slice:
    return slice(max(first, 0), max(stop, 0))


def _daily_hours(booking: tuple) -> float:
    return booking.hours / (booking.stop - booking.first)


def _pack_bookings(bookings: list[tuple], free_hours: np.ndarray) -> list[tuple]:
    """Greedily pack one person's bookings in three sort orders and return the result with the most bookings."""
    packings = []
    for sort_key in (
        _daily_hours,
        lambda booking: booking.stop,
        lambda booking: -booking.hours,
    ):
        remaining_hours, packed = free_hours.copy(), []
        for booking in sorted(bookings, key=sort_key):
            available_hours = remaining_hours[_day_slice(booking.first, booking.stop)]
            if (available_hours >= _daily_hours(booking)).all():
                available_hours -= _daily_hours(booking)
                packed.append(booking)
        packings.append(packed)
    return max(
        packings,
        key=lambda packed: (len(packed), sum(booking.hours for booking in packed)),
    )
