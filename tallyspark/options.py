"""Switches that choose between the intended and the literal curation rules."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_DATE_LAYOUTS = ("d/M/yyyy", "d-M-yyyy", "yyyy-M-d", "d MMM yyyy")


@dataclass(frozen=True)
class CurateOptions:
    """How curation treats missing text, date layouts and repeated products.

    ``missing_text``: ``None`` keeps missing text NULL so the catalogue can
    backfill it; ``"nan"`` turns it into the word ``Nan`` (``nan`` for the
    channel), as a spreadsheet-to-text cast does, which disables the backfill.

    ``date_layouts``: accepted layouts, tried in order; ``date_time``
    also accepts a trailing `` H:m:s``.

    ``dedupe_dimension``: reduce the catalogue to its last row per product id
    before enrichment; ``False`` lets a repeated id multiply transactions.
    """

    missing_text: str | None = None
    date_layouts: tuple[str, ...] = DEFAULT_DATE_LAYOUTS
    date_time: bool = True
    dedupe_dimension: bool = True

    @classmethod
    def as_written(cls) -> CurateOptions:
        """The literal rules: text is cast before missing values are handled
        (so missing text becomes ``Nan``), one date layout is accepted, and
        the catalogue is merged unreduced."""
        return cls(
            missing_text="nan",
            date_layouts=("d/M/yyyy",),
            date_time=False,
            dedupe_dimension=False,
        )
