WITH known AS (
    SELECT kind AS target, code AS value FROM code_lists
    UNION ALL SELECT 'titles.bid', bid::VARCHAR FROM titles
    UNION ALL SELECT 'copies.item', item FROM copies
    UNION ALL SELECT 'patrons.patronid', patronid FROM patrons
), links(link, target, used) AS (
    SELECT 'copies.bid', 'titles.bid', list(bid::VARCHAR) FROM copies
    UNION ALL SELECT 'copies.status', 'status', list(status) FROM copies
    UNION ALL SELECT 'copies.branch', 'branch', list(branch::VARCHAR) FROM copies
    UNION ALL SELECT 'copies.owningbranch', 'branch', list(owningbranch::VARCHAR) FROM copies
    UNION ALL SELECT 'copies.location', 'location', list(location::VARCHAR) FROM copies
    UNION ALL SELECT 'copies.media', 'media', list(media::VARCHAR) FROM copies
    UNION ALL SELECT 'titles.format', 'format', list(format::VARCHAR) FROM titles
    UNION ALL SELECT 'txlog.item', 'copies.item', list(item) FROM txlog
    UNION ALL SELECT 'txlog.patronid', 'patrons.patronid', list(patronid) FROM txlog
    UNION ALL SELECT 'holds.bid', 'titles.bid', list(bid::VARCHAR) FROM holds
    UNION ALL SELECT 'holds.item', 'copies.item', list(item) FROM holds
    UNION ALL SELECT 'order_lines.bid', 'titles.bid', list(bid::VARCHAR) FROM order_lines
    UNION ALL SELECT 'order_lines.vendorcode', 'vendor', list(vendorcode) FROM order_lines
    UNION ALL SELECT 'notices.item', 'copies.item', list(item) FROM notices
    UNION ALL SELECT 'notices.patronid', 'patrons.patronid', list(patronid) FROM notices
    UNION ALL SELECT 'notices.noticebranch', 'branch', list(noticebranch::VARCHAR) FROM notices
    UNION ALL SELECT 'title_tags.bid', 'titles.bid', list(bid::VARCHAR) FROM title_tags
), uses AS (
    SELECT link, target, nullif(unnest(used), '') AS value FROM links
), orphans AS (
    SELECT link, value FROM uses ANTI JOIN known USING (target, value) WHERE value IS NOT NULL
)
SELECT l.link,
       (SELECT count(*) FROM uses u WHERE u.link = l.link) AS total_rows,
       (SELECT count(*) FROM uses u WHERE u.link = l.link AND u.value IS NULL) AS null_rows,
       (SELECT count(*) FROM orphans o WHERE o.link = l.link) AS orphan_rows,
       (SELECT count(DISTINCT o.value) FROM orphans o WHERE o.link = l.link) AS orphan_values
FROM links l
