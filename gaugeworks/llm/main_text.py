"""Extract the main text of web pages using line-block text density.

After stripping the markup, line lengths are summed over a sliding window. The sum rises sharply
where body text begins and drops to zero where the window contains only gaps or link lines.
Regions that are small relative to the largest are ignored, and the text from the start of the first
remaining region to the end of the last is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame

from gaugeworks.llm.batches import map_texts
from gaugeworks.llm.page_lines import Line, Zone, extract_page_lines


@dataclass(frozen=True)
class ExtractionSettings:
    """Thresholds and weights for density-based text extraction.

    Attributes:
        window: the number of lines in the sliding window.
        surge_chars: minimum window sum for body text. If no window on the page reaches it, the
            highest sum is used as the threshold.
        least_share: minimum region size, as a fraction of the page's largest region.
        most_link_share: lines with a higher fraction of letters in links are treated as navigation.
        outside_weight: weight of each character outside the zone marked up as the article.
        weight_beside_headline: replaces ``outside_weight`` if that zone also contains the headline.
    """

    window: int = 3
    surge_chars: int = 86
    least_share: float = 0.4
    most_link_share: float = 0.8
    outside_weight: float = 0.25
    weight_beside_headline: float = 0.01


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    settings: ExtractionSettings = ExtractionSettings(),
) -> DataFrame:
    """Add ``text``, the full page's main content without menus, ads, comments or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line between them. Pages that are null, empty or have no body text
    produce an empty string. Regions of equal size are all kept.
    """

    def extract_batch(sources: list[str]) -> list[str]:
        return [extract_page_text(source, settings) for source in sources]

    return pages.withColumn("text", map_texts(html, "string", lambda: extract_batch))


def extract_page_text(
    page: str, settings: ExtractionSettings = ExtractionSettings()
) -> str:
    """Extract the main text from a single HTML page."""
    lines = _pad_gaps(*extract_page_lines(page), settings.window)
    weights = _compute_line_weights(lines, settings)
    regions = list(_find_content_regions(weights, settings))
    if not regions:
        return ""
    sizes = [sum(weights[region]) for region in regions]
    min_size = settings.least_share * max(sizes)
    main_regions = [region for region, size in zip(regions, sizes) if size >= min_size]
    min_zone = min(lines[region.start].zone for region in main_regions)
    content_range = range(main_regions[0].start, main_regions[-1].stop)
    blocks = [
        lines[i] for i in content_range if weights[i] and lines[i].zone >= min_zone
    ]
    # A headline is often in its own container and too short to reach the density threshold.
    preceding = [line for line in lines[: content_range.start] if line][-1:]
    if (
        preceding
        and preceding[0].heading
        and min_zone < Zone.ARTICLE
        and not blocks[0].heading
    ):
        blocks = preceding + blocks
    return "\n\n".join(line.text for line in blocks)


def _pad_gaps(lines: list[Line], gaps: set[int], window: int) -> list[Line | None]:
    """Insert ``window`` blank entries at the start, at each gap and at each zone change."""
    padded = []
    for i, line in enumerate(lines):
        if i == 0 or i in gaps or line.zone != lines[i - 1].zone:
            padded += [None] * window
        padded.append(line)
    return padded


def _compute_line_weights(
    lines: list[Line | None], settings: ExtractionSettings
) -> list[float]:
    """Return each line's length weighted by zone. Blank and navigation lines get zero."""

    def is_content(line: Line | None) -> bool:
        if line is None:
            return False
        return line.link_share <= settings.most_link_share or bool(
            line.heading and line.zone
        )

    content_lines = [line if is_content(line) else None for line in lines]
    best_zone = max((line.zone for line in content_lines if line), default=Zone.PAGE)
    has_headline = any(
        line and (line.zone, line.heading) == (best_zone, "h1")
        for line in content_lines
    )
    outside_weight = (
        settings.weight_beside_headline if has_headline else settings.outside_weight
    )
    return [
        (
            len(line.text) * (1 if line.zone == best_zone else outside_weight)
            if line
            else 0
        )
        for line in content_lines
    ]


def _find_content_regions(
    weights: list[float], settings: ExtractionSettings
) -> Iterator[slice]:
    """Yield a slice of lines for each run of positive window sums that reaches the threshold."""
    prefix_sums = list(accumulate([0, *weights, *[0] * settings.window]))
    window_sums = [
        prefix_sums[i + settings.window] - prefix_sums[i] for i in range(len(weights))
    ]
    threshold = min(settings.surge_chars, max(window_sums, default=0))
    for has_text, indices in groupby(
        range(len(window_sums)), key=lambda i: window_sums[i] > 0
    ):
        indices = list(indices)
        if has_text and max(window_sums[i] for i in indices) >= threshold:
            yield slice(indices[0] + settings.window - 1, indices[-1] + 1)
