SELECT export_id, record_no, file_name, reason FROM export_records WHERE reason IS NOT NULL
