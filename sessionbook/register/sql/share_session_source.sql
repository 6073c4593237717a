-- One row per share session.
select * exclude (asset_class) from $session_sources where asset_class = 'share'
