"""Labelled pages that the main-text model learns from.

The pages are made up. Each layout is one common way to build a page; ``data-main`` marks the element
that holds the main text, and framing elements inside it don't count. ``{p}``, ``{s}`` and ``{l}`` stand
for a paragraph, a short line and a link.
"""

from __future__ import annotations

import random

LAYOUTS = (
    "<body><nav><ul><li>{l}</li><li>{l}</li><li>{l}</li></ul></nav><div class='ad'>{s}</div><article data-main><h1>{s}</h1>{p}{p}{p}</article><footer>{s}</footer></body>",
    "<body><header><h1>{s}</h1><p>{s}</p></header><main data-main><h2>{s}</h2>{p}{p}<ul><li>{s}</li><li>{s}</li></ul>{p}</main><aside><h3>{s}</h3><ul><li>{l}</li><li>{l}</li></ul></aside><footer><p>{s}</p></footer></body>",
    "<body><div id='header'><div class='menu'>{l} {l} {l}</div></div><div id='content' data-main><h1>{s}</h1>{p}{p}{p}</div><div id='sidebar'><h3>{s}</h3><p>{s}</p>{l}</div><div id='footer'>{s}</div></body>",
    "<body><div class='navbar'>{l}{l}{l}</div><div class='wrapper'><div class='post-content' data-main><h2>{s}</h2>{p}<blockquote>{s}</blockquote>{p}</div><div class='comments'><h3>{s}</h3><div class='comment'>{p}</div><div class='comment'>{p}</div></div></div></body>",
    "<body><div class='cookie-notice'><p>{s}</p></div><section><article data-main><header><h1>{s}</h1></header>{p}{p}<table><tr><td>{s}</td><td>{s}</td></tr></table>{p}<div class='share'>{l}{l}</div></article><section class='related'><h3>{s}</h3><ul><li>{l}</li><li>{l}</li></ul></section></section></body>",
    "<body><form class='search'>{s}</form><div class='breadcrumbs'>{l} {l}</div><div class='story-body' data-main>{p}{p}{p}<div class='advertisement'>{s}</div>{p}</div><div class='newsletter'><p>{s}</p></div></body>",
    "<body><header>{l}{l}</header><div class='row'><div class='col' data-main><h1>{s}</h1>{p}{p}{p}</div><div class='widget'><p>{s}</p></div></div><footer>{s} {l}</footer></body>",
    "<body><table><tr><td class='menu'>{l}<br>{l}<br>{l}</td><td data-main>{p}{p}{p}</td></tr></table><p class='copyright'>{s}</p></body>",
    "<body data-main><h1>{s}</h1>{p}{p}{p}{p}</body>",
    "<body><nav>{l}{l}</nav><main data-main><section><h2>{s}</h2>{p}{p}</section><section><h2>{s}</h2>{p}</section><section id='comments'><h2>{s}</h2><article>{p}</article></section></main><aside class='promo'>{p}</aside></body>",
    "<body><div class='banner'>{s}</div><article data-main>{p}<ol><li>{s}</li><li>{s}</li><li>{s}</li></ol><h3>{s}</h3><p>{s}</p>{p}<aside>{s}</aside></article><div class='pagination'>{l}{l}</div></body>",
    "<body><nav><a>{s}</a></nav></body>",
)
_WORDS = "a the of water river stone house green light people often under never between their which found again large small year".split()


def labelled_pages(copies: int = 12, seed: int = 5) -> list[str]:
    """``copies`` pages of each layout, with filler text of varied length."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join(rng.choices(_WORDS, k=rng.randint(least, most))).capitalize()

    def filled(layout: str) -> str:
        fill = {"{p}": lambda: f"<p>{words(2, 90)}.</p>", "{s}": lambda: words(1, 14), "{l}": lambda: f"<a href='#'>{words(1, 4)}</a>"}
        for mark, make in fill.items():
            while mark in layout:
                layout = layout.replace(mark, make(), 1)
        return layout

    return [filled(layout) for layout in LAYOUTS for _ in range(copies)]
