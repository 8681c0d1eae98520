"""Artist profiles look up every title once and pass repeated lines by."""

from lagoon.plans.film.artists import artist_filmographies

FIELDS = ["id", "tituloPincipal", "anoLancamento", "notaMedia", "nomeArtista", "anoNascimento", "titulosMaisConhecidos"]


def test_own_and_best_known_titles_share_one_look_up(spark):
    # made-up credit lines: a repeated one, an id that both dumps have, ids without a title, and an artist without a birth year
    films = [("t1", "One", "1990", "6.0", "A", "1950", "t1, t2,t9"), ("t1", "One", "1990", "6.0", "A", "1950", "t1, t2,t9"), ("t3", "\\N", "2001", "\\N", "B", "\\N", "\\N")]
    series = [("t1", "One again", "1985", "8.0", "A", "1950", "t3"), ("t2", "Two", "1999", "7.0", "\\N", "\\N", "t1")]
    films, series = (spark.createDataFrame(rows, FIELDS) for rows in (films, series))
    found = artist_filmographies(films, series)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange hashpartitioning") <= 5
    assert sorted(map(tuple, found.collect())) == [("A", 1950, 1, 1, 1985, 1990, 7.0, ["One", "Two"]), ("B", None, 1, 0, 2001, 2001, None, [])]
