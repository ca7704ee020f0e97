SELECT DISTINCT user_email, time_zone AS windows_name FROM mailbox_settings
