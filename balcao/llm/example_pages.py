"""Synthetic pages in common layouts, used to train the default block classifier.

The placeholder ``{main 5-40}`` expands to 5 to 40 words of main content, and ``{other 5-40}`` to 5 to 40 words of
boilerplate.
"""

import re
from random import Random

MAIN_WORD = "main"

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+) (\d+)-(\d+)\}")
_LINKS = "<ul>" + '<li><a href="/">{other 1-3}</a></li>' * 4 + "</ul>"
_TEASERS = '<h3>{other 1-3}</h3><p><a href="/">{other 4-14}</a></p><p><a href="/">{other 6-14}</a> {other 1-2}</p>'
_COMMENTS = (
    "<h3>{other 1-3}</h3>"
    + '<div><a href="/">{other 1-2}</a> {other 1-4}</div><p>{other 3-150}</p>' * 2
)
_MORE = (
    '<p>{other 1-2} <a href="/">{other 8-14}</a></p><div>'
    + '<a href="/">{other 1-2}</a> ' * 2
    + "</div>"
)
_BODIES = (
    "<p>{main 30-150}</p><p>{main 1-8}</p><p>{main 20-90}</p><p>{main 1-30}</p><p>{main 40-200}</p><p>{main 1-6}</p>",
    '<p>{main 20-60} <a href="/">{main 1-5}</a></p><h2>{main 1-7}</h2><p>{main 60-160}</p><p>{main 3-9} <a href="/">'
    "{main 1-4}</a></p><ul><li>{main 1-12}</li><li>{main 1-12}</li><li>{main 2-25}</li></ul><p>{main 60-120}</p>",
    "<p>{main 70-140}</p><blockquote>{main 5-40}</blockquote><pre>{main 3-30}</pre><p>{main 50-200}</p>"
    "<table><tr><th>{main 1-2}</th><td>{main 1-4}</td></tr></table>",
    "<div>{main 40-120}</div><div>{main 3-30}</div><div>{main 50-120}</div><div>{main 40-100}</div>",
    '<p>{main 130-300} <a href="/">{main 1-9}</a></p><p>{main 2-60}</p>',
    "{main 130-400}",
)
_SHORT_BODIES = (
    "<p>{main 1-20}</p>",
    "<p>{main 1-10}</p><p>{main 1-10}</p><p>{main 1-40}</p>",
    "{main 20-100}",
)

_MARKED_LAYOUTS = (
    "<header><h1><a href='/'>{other 1-3}</a></h1><p>{other 3-12}</p></header><nav>LINKS</nav>"
    "<article><h1>{main 1-14}</h1>BODY</article><aside><p>{other 10-90}</p>TEASERS</aside><footer>{other 4-60}",
    "<div class='cookie-notice'><p>{other 15-70}</p></div><main><article><header><h1>{main 2-12}</h1></header>BODY"
    "<div class='ad'>{other 4-40}</div>MORE</article><section id='comments'>COMMENTS</section></main><p>{other 4-30}",
    "<div>LINKS</div><div>{other 5-50}</div><article><h1>{main 2-12}</h1>BODY</article><div>COMMENTS</div>"
    "<form><label>{other 1-4}</label><p>{other 8-30}</p></form><div>{other 3-25}</div>",
    "<div id='header'>{other 2-8}</div><div class='menu'>LINKS</div><div id='content'><h2>{main 2-12}</h2>BODY</div>"
    "<div class='sidebar'><p>{other 20-120}</p></div><div class='comments'>COMMENTS</div><div id='footer'>{other 5-40}",
    "<article><h1>{main 1-8}</h1>BODY</article>",
    "<nav>LINKS</nav><div class='advert'>{other 3-30}</div><main>BODY</main><aside><h2>{other 1-4}</h2>{other 40-300}",
    "BODY",
)
_UNMARKED_LAYOUTS = (
    "<div>{other 1-6}</div><div>LINKS</div><div><h1>{main 2-12}</h1>BODYMORE</div><div>TEASERS</div><div>{other 4-20}",
    "<table><tr><td>LINKS<p>{other 2-15}</p></td><td><h1>{main 2-10}</h1>BODY</td></tr></table><center>{other 3-15}",
    "<div>LINKS</div><div><h1>{main 2-12}</h1><div>BODY</div></div><div>TEASERS</div><div><p>{other 5-25}</p></div>",
    "<div>LINKS</div><div>{other 8-30}</div><div><h1>{main 2-12}</h1>BODYBODY</div><div>COMMENTS</div>{other 3-20}",
    "LINKS<h1>{main 2-12}</h1>BODYLINKS<div>{other 3-12}</div>",
)


def generate_example_pages(variants: int = 3) -> list[str]:
    """Generate ``variants`` pages with random block lengths for each combination of layout and body.

    Short bodies are only paired with marked layouts, where they can be distinguished from boilerplate.
    """
    pairs = [
        (layout, body)
        for layout in _MARKED_LAYOUTS + _UNMARKED_LAYOUTS
        for body in _BODIES
    ]
    pairs += [(layout, body) for layout in _MARKED_LAYOUTS for body in _SHORT_BODIES]
    fragments = {
        "LINKS": _LINKS,
        "TEASERS": _TEASERS,
        "COMMENTS": _COMMENTS,
        "MORE": _MORE,
    }
    rng = Random(0)

    def render_page(layout: str, body: str) -> str:
        template = re.sub(
            "|".join(fragments),
            lambda match: fragments[match[0]],
            layout.replace("BODY", body),
        )
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: f"{match[1]} " * rng.randint(int(match[2]), int(match[3])),
            template,
        )

    return [render_page(layout, body) for layout, body in pairs * variants]
