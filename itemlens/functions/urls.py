"""URL reference resolution per RFC 3986, section 5.2. Case and percent-encoding are preserved."""

from itemlens.functions.sql import let, literal

_COMPONENT_NAMES = ("scheme", "authority", "path", "query", "fragment")
_URL_COMPONENTS = literal(
    r"(?s)\A([A-Za-z][A-Za-z0-9+.\-]*+:)?+(//[^/?#]*+)?+([^?#]*+)(\?[^#]*+)?+(.*+)"
)
_DOT_SEGMENT = literal(r"(?<![^/])\.\.?(?![^/])")
_LEADING_DOTS = literal(r"\A(?:\.\.?(?:/|\z))++")
_TRAILING_DOTS = literal(r"(/\.\.?)\z")
_SEGMENT = literal(r"/[^/]*+|[^/]++")
_SEGMENT_CHUNK = literal(r"(?:/[^/]*+|[^/]++){1,512}+")
_DIRECTORY_PREFIX = literal(r"(?s)\A.*/")


def resolved(base: str, reference: str) -> str:
    """Resolve ``reference`` against the absolute URL ``base``.

    As in browsers, a reference that only repeats the base's scheme, such as ``https:page``, is treated as relative.
    """
    overrides_authority = (
        "ref.authority != '' OR lower(ref.scheme) NOT IN ('', lower(home.scheme))"
    )
    base_dir = f"if(home.authority != '' AND home.path = '', '/', regexp_extract(home.path, {_DIRECTORY_PREFIX}, 0))"
    merged_path = f"if(leaves_site OR startswith(ref.path, '/'), ref.path, concat({base_dir}, ref.path))"
    path_and_query = (
        f"concat({let('path', merged_path, _remove_dot_segments('path'))}, ref.query)"
    )
    target_url = f"""concat(
        if(ref.scheme = '', home.scheme, ref.scheme),
        if(leaves_site, ref.authority, home.authority),
        if(leaves_site OR ref.path != '', {path_and_query}, concat(home.path, if(ref.query = '', home.query, ref.query))),
        ref.fragment)"""
    return let(
        "home",
        _parts(base),
        let(
            "ref",
            _parts(reference),
            let("leaves_site", overrides_authority, target_url),
        ),
    )


def _parts(url: str) -> str:
    """Parse a URL into a ``scheme, authority, path, query, fragment`` struct.

    Each component includes its delimiter, or is empty if absent.
    """
    fields = (
        f"'{name}', regexp_extract({url}, {_URL_COMPONENTS}, {group})"
        for group, name in enumerate(_COMPONENT_NAMES, 1)
    )
    return f"named_struct({', '.join(fields)})"


def _remove_dot_segments(path: str) -> str:
    """Resolve and remove the ``.`` and ``..`` segments of a path.

    Implements the RFC's segment stack as a right-to-left fold, where each ``..`` increments a count of pending pops.
    Spark copies the accumulator at every step, so long paths are folded in chunks, each starting from an empty string.
    """
    trimmed = f"regexp_replace(regexp_replace({path}, {_LEADING_DOTS}, ''), {_TRAILING_DOTS}, '$1/')"
    merge_expr = """CASE
        WHEN segment = '/.' THEN stack
        WHEN segment = '/..' THEN struct(stack.pops + 1 AS pops, stack.kept AS kept)
        WHEN stack.pops > 0 THEN struct(stack.pops - 1 AS pops, stack.kept AS kept)
        ELSE struct(0 AS pops, concat(segment, stack.kept) AS kept) END"""
    segments = f"reverse(regexp_extract_all(stretch, {_SEGMENT}, 0))"
    finish_expr = (
        "stack -> struct(stack.pops AS pops, concat(stack.kept, later.kept) AS kept)"
    )
    folded_chunk = f"aggregate({segments}, struct(later.pops AS pops, '' AS kept), (stack, segment) -> {merge_expr}, {finish_expr})"
    chunks = f"reverse(regexp_extract_all({trimmed}, {_SEGMENT_CHUNK}, 0))"
    normalized_path = f"aggregate({chunks}, struct(0 AS pops, '' AS kept), (later, stretch) -> {folded_chunk}).kept"
    return f"if({path} RLIKE {_DOT_SEGMENT}, {normalized_path}, {path})"
