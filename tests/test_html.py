"""Listing-page walking and the first video element of detail pages."""
from scribeflow.jobs.pages import listing_records

PAGE = """<a title="Early" href="?id=1">x</a>
<h2>Talks <br> Dr. Lee</h2>
<a title=" 'Q&amp;A' " href="?id=2">x</a>
<a href="?id=3">no title</a> <a title="" href="?id=4">empty title</a>
<!-- <a title="Hidden" href="?id=5">x</a> -->
<script>var t = '<a title="Script" href="?id=6">';</script>
<h2>Summit<i>2021</i></h2>
<A TITLE="Opening" HREF="?id=6">x</A>
<a title='Unclosed' href='?id=7'>y
<h2>Next</h2>
<a title="Last" href="?id=8">z</a>"""


def test_listing_records(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, '<a title="Other" href="?id=9">o</a>')], "page_id long, html string")
    rows = {(r.page_id, r.pos): (r.section, r.title, r.video_url) for r in listing_records(pages).collect()}
    assert rows[(1, 1)] == (None, "early", "?id=1")
    assert rows[(1, 3)] == ("talksdr. lee", "q&a", "?id=2")
    assert rows[(1, 7)] == ("summit2021", "opening", "?id=6")
    assert rows[(1, 8)] == ("summit2021", "unclosed", "?id=7")
    assert rows[(2, 1)] == (None, "other", "?id=9")
