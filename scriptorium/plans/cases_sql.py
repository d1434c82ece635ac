"""Reference SQL (DuckDB dialect) for the case jobs that need no XML parsing.

Jobs built on parsed XML are checked against a plain-Python build in the tests instead.
"""

_BUCKET = """case when {c} like '%PERSON%' then 'PERSON' when {c} like '%LOCATION%' then 'LOCATION'
  when {c} like '%ORGANIZATION%' then 'ORGANIZATION' end"""

_FLAT = """
t as (select distinct id, field, annotation, annotated_at from tagger_output),
p as (select id, field, annotated_at,
        from_json(annotation, '{"sentences":[{"tokens":[{"originalText":"VARCHAR","ner":"VARCHAR"}]}]}').sentences as s
      from t where annotation is not null and json_valid(annotation)),
s1 as (select id, field, annotated_at, generate_subscripts(s, 1) as sentence_pos, unnest(s) as sent from p),
flat as (select id, field, annotated_at, cast(sentence_pos as integer) as sentence_pos,
           cast(generate_subscripts(sent.tokens, 1) as integer) as token_pos, unnest(sent.tokens) as tok from s1)
"""

CASE_FILE_LISTING_SQL = """
select path, batch_day, file_name, suffix(file_name, '.xml') as taken,
  case when suffix(file_name, '.xml') then left(file_name, length(file_name) - 4) end as id
from (select *, regexp_extract(path, '[^/]*$') as file_name from case_files)
"""

GAZETTEER_ENTITIES_SQL = f"""
select distinct token, {_BUCKET.format(c='label')} as bucket from gazetteer
where token is not null and {_BUCKET.format(c='label')} is not null
"""

GAZETTEER_CONFLICTS_SQL = f"""
select token, labels,
  list_sort(list_distinct(list_filter([{_BUCKET.format(c='l')} for l in labels], lambda b: b is not null))) as buckets
from (select token, list_sort(list(distinct label) filter (where label is not null)) as labels
      from gazetteer group by token) where len(labels) >= 2
"""

FLATTEN_ANNOTATIONS_SQL = "with " + _FLAT + """
select id, field, annotated_at, sentence_pos, token_pos, tok.originalText as token, tok.ner as label from flat
"""

CLASSIFY_ANNOTATION_ENTITIES_SQL = "with " + _FLAT + f"""
select * from (
  select id, field, annotated_at, sentence_pos, token_pos, replace(tok.originalText, '"', '') as token,
         {_BUCKET.format(c='tok.ner')} as bucket from flat)
where bucket is not null and token <> ''
"""

COLLECT_ANNOTATION_ENTITIES_SQL = "with " + _FLAT + f""",
c as (select id, replace(tok.originalText, '"', '') as token, {_BUCKET.format(c='tok.ner')} as bucket from flat)
select i.id,
  coalesce(list_sort(list(distinct token) filter (where bucket = 'PERSON' and token <> '')), []) as person,
  coalesce(list_sort(list(distinct token) filter (where bucket = 'LOCATION' and token <> '')), []) as location,
  coalesce(list_sort(list(distinct token) filter (where bucket = 'ORGANIZATION' and token <> '')), []) as organization
from (select distinct id from p) i left join c using (id) group by i.id
"""

GAZETTEER_FROM_ANNOTATIONS_SQL = "with " + _FLAT + f""",
b as (select tok.originalText as token, coalesce({_BUCKET.format(c='tok.ner')}, 'NONE') as bucket
      from flat where tok.originalText is not null),
c as (select token, bucket, count(*) as n from b group by all),
r as (select *, sum(n) over (partition by token) as occurrences,
        row_number() over (partition by token order by n desc,
          case bucket when 'NONE' then 0 when 'PERSON' then 1 when 'LOCATION' then 2 else 3 end) as rk from c)
select token, bucket, occurrences, n / occurrences as share from r
where rk = 1 and occurrences >= 3 and bucket <> 'NONE'
"""

POSTINGS_DOCUMENTS_SQL = r"""
select term, doc_id, count(*) as tf
from (select doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) as term from documents)
group by all
"""

CASE_INDEX_DOCUMENTS_SQL = r"""
with l as (select doc_id, regexp_split_to_array(coalesce(text, ''), '\r\n|\r|\n') as lines, lang from documents),
d as (select 'doc_' || doc_id as id,
        regexp_replace('http://example.org/doc/' || doc_id, '[\x00-\x1F]', '', 'g') as austlii,
        'Document ' || doc_id as name,
        regexp_replace(coalesce(lang, ''), '[\x00-\x1F]', '', 'g') || ' ' ||
          regexp_replace(lines[1], '[\x00-\x1F]', '', 'g') || ' ' as catchphrases,
        array_to_string([regexp_replace(x, '[\x00-\x1F]', '', 'g') for x in lines], '') as sentences from l),
g as (select * from (values ('Eriner', 'PERSON'), ('Retion', 'PERSON'), ('Enmentai', 'LOCATION'),
                            ('Erreth', 'LOCATION'), ('Apache', 'ORGANIZATION')) v(token, bucket)),
t as (select id, unnest(regexp_extract_all(catchphrases, '[\p{L}\p{N}]+')) as token from d
      union all select id, unnest(regexp_extract_all(sentences, '[\p{L}\p{N}]+')) as token from d),
e as (select id, bucket, token from t join g using (token))
select d.id, austlii, name, catchphrases, sentences,
  coalesce((select list_sort(list(distinct token)) from e where e.id = d.id and bucket = 'PERSON'), []) as person,
  coalesce((select list_sort(list(distinct token)) from e where e.id = d.id and bucket = 'LOCATION'), []) as location,
  coalesce((select list_sort(list(distinct token)) from e where e.id = d.id and bucket = 'ORGANIZATION'), []) as organization
from d
"""
