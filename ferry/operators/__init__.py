"""Table operators of the copy: discovery (``catalog``), conforming (``conform``), loading and
publishing (``load``), destination listings (``destination``), the row-count audit (``audit``)
and deeper comparisons of a table with its copy (``compare``)."""
