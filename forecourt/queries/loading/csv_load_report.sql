SELECT sent.file_name,
       bool_or(sent.record_no = 0 AND csv_text =
           'id,price,vin,manufacturer,model,year,odometer,fuel,transmission,drive,paint_color,'
           || 'condition,title_status,image_url,description,posting_date,region,state,lat,long'
       ) AS header_ok,
       count(parsed.record_id) AS records,
       count(parsed.record_id) - count(rejected_text) AS loaded,
       count(rejected_text) AS rejected,
       count(*) FILTER (has_unreadable_value) AS with_unreadable_value
FROM listing_csv_records AS sent
LEFT JOIN @parse_csv_records AS parsed USING (record_id)
GROUP BY sent.file_name
