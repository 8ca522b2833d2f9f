WITH audit AS (
  SELECT t.site_id, t.tool_id, t.page_id, u.user_id FROM site_tool t
  JOIN user_id_map u ON (t.site_id = '~' || u.eid OR t.site_id = '~' || u.user_id)
  WHERE t.registration = 'sakai.iframe' AND contains(t.title, 'Project Site Migration')
)
SELECT site_id, tool_id, page_id, user_id FROM audit
