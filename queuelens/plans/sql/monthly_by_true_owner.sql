SELECT month,
       count(*) FILTER (true_owner = 'Billing') AS billing,
       count(*) FILTER (true_owner = 'Chat Frontline') AS chat_frontline,
       count(*) FILTER (true_owner = 'Email Frontline') AS email_frontline,
       count(*) FILTER (true_owner = 'Escalations & Warranty') AS escalations_warranty,
       count(*) FILTER (true_owner = 'Logistics') AS logistics,
       count(*) FILTER (true_owner = 'Returns Desk') AS returns_desk,
       count(*) FILTER (true_owner = 'Voice Frontline') AS voice_frontline
FROM owned
WHERE true_owner IS NOT NULL
GROUP BY month
