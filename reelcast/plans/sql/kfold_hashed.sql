SELECT id, fold, count(*) OVER (PARTITION BY fold) AS n_valid, count(*) OVER () - n_valid AS n_fit
FROM (SELECT id, (('0x' || md5('42:' || id)[:8])::BIGINT % 10)::INTEGER AS fold FROM films_train)
