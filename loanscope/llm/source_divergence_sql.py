"""The source audit as SQL over the table ``documents``, to compare results with."""

SOURCE_AUDIT_SQL = r"""
with docs as (
  select row_number() over () as doc, coalesce(lang, '') as lang, coalesce(source, '') as source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as found
  from documents
), uses as (
  select doc, lang, source, unnest(found) as term from docs
), kept as (
  select lang, term, count(*) as lang_n from uses group by lang, term having count(distinct doc) >= 30
), vocabulary as (
  select lang, count(*) as terms, sum(lang_n) as lang_size from kept group by lang
), groups as (
  select distinct lang, source from docs
), counts as (
  select g.lang, g.source, k.term, k.lang_n, count(u.doc) as n
  from groups g join kept k on k.lang = g.lang
  left join uses u on u.lang = g.lang and u.source = g.source and u.term = k.term
  group by all
), shares as (
  select c.*, 1 + (1000000000 * (n + 5)::hugeint) // (sum(n) over (partition by c.lang, source) + 5 * terms) as p,
    1 + (1000000000 * (lang_n + 5)::hugeint) // (lang_size + 5 * terms) as q
  from counts c join vocabulary v on v.lang = c.lang
), items as (
  select a.lang, a.source, 'pair' as part, b.source as item,
    coalesce((select sum(abs(x.p - y.p)) from shares x join shares y on x.lang = y.lang and x.term = y.term
      where x.lang = a.lang and x.source = a.source and y.source = b.source), 0) as value
  from groups a join groups b on a.lang = b.lang and a.source <> b.source
  union all
  select lang, source, 'term', term, p - q from shares where n > 0 and p > q
)
select lang, source, part, item, value::bigint as value,
  row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from items
qualify part = 'pair' or rank <= 50
"""
