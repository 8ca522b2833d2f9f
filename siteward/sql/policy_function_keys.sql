SELECT function_key, function_name FROM realm_function WHERE function_name IN ('annc.delete.any', 'annc.delete.own', 'annc.new', 'annc.revise.any', 'annc.revise.own', 'calendar.delete.any', 'calendar.delete.own', 'calendar.import', 'calendar.new', 'calendar.revise.any', 'calendar.revise.own', 'chat.delete.any', 'chat.delete.channel', 'chat.delete.own', 'chat.new', 'chat.new.channel', 'content.delete.any', 'content.delete.own', 'content.hidden', 'content.new', 'content.revise.any', 'content.revise.own', 'content.all.groups', 'dropbox.maintain', 'mail.delete.any', 'mail.new', 'realm.del', 'realm.upd', 'realm.upd.own', 'site.upd', 'site.upd.site.mbrshp', 'site.upd.grp.mbrshp')
