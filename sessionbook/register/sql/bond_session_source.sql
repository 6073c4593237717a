-- One row per bond session.
select * exclude (asset_class) from $session_sources where asset_class = 'bond'
